-- needs: stress_frame
-- Financial sub-index: mean of the three financial z-scores.
SELECT geo_id, date, z_policy_stress, z_slope_stress, z_vix_stress, financial_stress_index
FROM stress_frame WHERE financial_stress_index IS NOT NULL

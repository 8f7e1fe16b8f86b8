-- needs: stress_frame
-- Oriented z-scores of all seven indicators per panel row.
SELECT geo_id, date, z_cpi_stress, z_unemp_stress, z_gdp_stress, z_cci_stress, z_policy_stress, z_slope_stress, z_vix_stress
FROM stress_frame

-- needs: stress_frame
-- Overall index: 0.6 macro plus 0.4 financial, with all seven z-scores.
SELECT geo_id, date, z_cpi_stress, z_unemp_stress, z_gdp_stress, z_cci_stress, z_policy_stress, z_slope_stress, z_vix_stress,
  macro_stress_index, financial_stress_index, overall_stress_index
FROM stress_frame WHERE overall_stress_index IS NOT NULL

-- needs: stress_frame
-- Macro sub-index: mean of the four macro z-scores.
SELECT geo_id, date, z_cpi_stress, z_unemp_stress, z_gdp_stress, z_cci_stress, macro_stress_index
FROM stress_frame WHERE macro_stress_index IS NOT NULL

-- needs: cpi_inflation_yoy, unemployment_rate_sa, gdp_growth_mom, consumer_confidence_monthly, policy_rate_monthly, yield_slope_monthly, volatility_monthly_avg
-- Geographies for which an indicator produced no row.
SELECT geo_id, 'cpi_inflation_yoy' AS indicator FROM geo_units WHERE geo_name NOT IN (SELECT geo FROM cpi_inflation_yoy)
UNION ALL SELECT geo_id, 'unemployment_rate_sa' FROM geo_units WHERE geo_name NOT IN (SELECT geo FROM unemployment_rate_sa)
UNION ALL SELECT geo_id, 'gdp_growth_mom' FROM geo_units WHERE geo_name NOT IN (SELECT geo FROM gdp_growth_mom)
UNION ALL SELECT geo_id, 'consumer_confidence_monthly' FROM geo_units WHERE geo_code NOT IN (SELECT ref_area FROM consumer_confidence_monthly)
UNION ALL SELECT geo_id, 'policy_rate_monthly' FROM geo_units WHERE geo_code NOT IN (SELECT market FROM policy_rate_monthly)
UNION ALL SELECT geo_id, 'yield_slope_monthly' FROM geo_units WHERE geo_code NOT IN (SELECT market FROM yield_slope_monthly)
UNION ALL SELECT geo_id, 'volatility_monthly_avg' FROM geo_units WHERE geo_code NOT IN (SELECT market FROM volatility_monthly_avg)

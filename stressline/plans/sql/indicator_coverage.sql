-- needs: cpi_inflation_yoy, unemployment_rate_sa, gdp_growth_mom, consumer_confidence_monthly, policy_rate_monthly, yield_slope_monthly, volatility_monthly_avg
-- Span, rows and missing months of each indicator per entity.
WITH s AS (
  SELECT 'cpi_inflation_yoy' AS indicator, geo AS entity, date FROM cpi_inflation_yoy WHERE cpi_inflation_yoy_pct IS NOT NULL
  UNION ALL SELECT 'unemployment_rate_sa', geo, date FROM unemployment_rate_sa WHERE unemployment_rate_sa_pct IS NOT NULL
  UNION ALL SELECT 'gdp_growth_mom', geo, date FROM gdp_growth_mom WHERE real_gdp_growth_mom_pct IS NOT NULL
  UNION ALL SELECT 'consumer_confidence_monthly', ref_area, date FROM consumer_confidence_monthly WHERE consumer_confidence_index IS NOT NULL
  UNION ALL SELECT 'policy_rate_monthly', market, date FROM policy_rate_monthly WHERE policy_rate_pct IS NOT NULL
  UNION ALL SELECT 'yield_slope_monthly', market, date FROM yield_slope_monthly WHERE yield_curve_slope_10y_2y_pct IS NOT NULL
  UNION ALL SELECT 'volatility_monthly_avg', market, date FROM volatility_monthly_avg WHERE vix_monthly IS NOT NULL
)
SELECT indicator, entity, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
  CAST(datediff('month', min(date), max(date)) + 1 - count(*) AS BIGINT) AS missing_months
FROM s GROUP BY 1, 2

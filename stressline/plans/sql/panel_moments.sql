-- needs: indicator_panel
-- Count, mean and population sd of each oriented indicator per geography.
WITH long AS (
  SELECT geo_id,
    unnest(['cpi_stress', 'unemp_stress', 'gdp_stress', 'cci_stress', 'policy_stress', 'slope_stress', 'vix_stress']) AS stress_column,
    unnest([cpi_inflation_yoy_pct, unemployment_rate_sa_pct, -real_gdp_growth_mom_pct, -consumer_confidence_index, policy_rate_pct,
            -yield_curve_slope_10y_2y_pct, vix_monthly]) AS s
  FROM indicator_panel
)
SELECT geo_id, stress_column, count(s) AS n, avg(s) AS mean, stddev_pop(s) AS sd_pop FROM long GROUP BY 1, 2

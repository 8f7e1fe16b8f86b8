-- needs: indicator_panel
-- Helper view: panel rows with oriented z-scores and the three indices (NULL where undefined).
WITH o AS (
  SELECT *, cpi_inflation_yoy_pct AS cpi_s, unemployment_rate_sa_pct AS unemp_s, -real_gdp_growth_mom_pct AS gdp_s,
    -consumer_confidence_index AS cci_s, policy_rate_pct AS policy_s, -yield_curve_slope_10y_2y_pct AS slope_s, vix_monthly AS vix_s
  FROM indicator_panel
), z AS (
  SELECT *,
    CASE WHEN stddev_pop(cpi_s) OVER w <> 0 THEN (cpi_s - avg(cpi_s) OVER w) / stddev_pop(cpi_s) OVER w END AS z_cpi_stress,
    CASE WHEN stddev_pop(unemp_s) OVER w <> 0 THEN (unemp_s - avg(unemp_s) OVER w) / stddev_pop(unemp_s) OVER w END AS z_unemp_stress,
    CASE WHEN stddev_pop(gdp_s) OVER w <> 0 THEN (gdp_s - avg(gdp_s) OVER w) / stddev_pop(gdp_s) OVER w END AS z_gdp_stress,
    CASE WHEN stddev_pop(cci_s) OVER w <> 0 THEN (cci_s - avg(cci_s) OVER w) / stddev_pop(cci_s) OVER w END AS z_cci_stress,
    CASE WHEN stddev_pop(policy_s) OVER w <> 0 THEN (policy_s - avg(policy_s) OVER w) / stddev_pop(policy_s) OVER w END AS z_policy_stress,
    CASE WHEN stddev_pop(slope_s) OVER w <> 0 THEN (slope_s - avg(slope_s) OVER w) / stddev_pop(slope_s) OVER w END AS z_slope_stress,
    CASE WHEN stddev_pop(vix_s) OVER w <> 0 THEN (vix_s - avg(vix_s) OVER w) / stddev_pop(vix_s) OVER w END AS z_vix_stress
  FROM o WINDOW w AS (PARTITION BY geo_id)
), i AS (
  SELECT *,
    (z_cpi_stress + z_unemp_stress + z_gdp_stress + z_cci_stress) / 4 AS macro_stress_index,
    (z_policy_stress + z_slope_stress + z_vix_stress) / 3 AS financial_stress_index
  FROM z
)
SELECT *, 0.6 * macro_stress_index + 0.4 * financial_stress_index AS overall_stress_index FROM i

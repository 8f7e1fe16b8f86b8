-- needs: indicator_panel
-- Pearson correlation of each pair of raw indicators per geography.
WITH long AS (
  SELECT geo_id, date,
    unnest(['cpi_inflation_yoy_pct', 'unemployment_rate_sa_pct', 'real_gdp_growth_mom_pct', 'consumer_confidence_index', 'policy_rate_pct',
            'yield_curve_slope_10y_2y_pct', 'vix_monthly']) AS ind,
    unnest([1, 2, 3, 4, 5, 6, 7]) AS pos,
    unnest([cpi_inflation_yoy_pct, unemployment_rate_sa_pct, real_gdp_growth_mom_pct, consumer_confidence_index, policy_rate_pct,
            yield_curve_slope_10y_2y_pct, vix_monthly]) AS v
  FROM indicator_panel
), pairs AS (
  SELECT a.geo_id, a.ind AS indicator_a, b.ind AS indicator_b,
    CASE WHEN a.v IS NOT NULL AND b.v IS NOT NULL THEN a.v END AS x, CASE WHEN a.v IS NOT NULL AND b.v IS NOT NULL THEN b.v END AS y
  FROM long a JOIN long b ON a.geo_id = b.geo_id AND a.date = b.date AND a.pos < b.pos
)
SELECT geo_id, indicator_a, indicator_b, count(x) AS pairs,
  CASE WHEN count(x) >= 2 AND stddev_pop(x) <> 0 AND stddev_pop(y) <> 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM pairs GROUP BY 1, 2, 3

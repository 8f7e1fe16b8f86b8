-- needs: stress_frame
-- Correlation of the overall index at row i with unemployment at row i + k, k from -24 to 24.
WITH o AS (
  SELECT geo_id, row_number() OVER (PARTITION BY geo_id ORDER BY date) - 1 AS i, overall_stress_index AS x, unemployment_rate_sa_pct AS y
  FROM stress_frame WHERE overall_stress_index IS NOT NULL
), ks AS (
  SELECT CAST(unnest(generate_series(-24, 24)) AS INTEGER) AS k
), pairs AS (
  SELECT a.geo_id, ks.k, a.x, b.y FROM o a JOIN ks ON true LEFT JOIN o b ON b.geo_id = a.geo_id AND b.i = a.i + ks.k
)
SELECT geo_id, k AS lag_months,
  CASE WHEN count(y) >= 2 AND stddev_pop(x) FILTER (WHERE y IS NOT NULL) <> 0 AND stddev_pop(y) <> 0
       THEN covar_pop(x, y) / (stddev_pop(x) FILTER (WHERE y IS NOT NULL) * stddev_pop(y)) END AS correlation
FROM pairs GROUP BY 1, 2

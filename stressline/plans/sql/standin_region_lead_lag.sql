-- needs: standin_frame
-- Lead-lag profile of the stand-in index against the stand-in unemployment rate.
WITH o AS (
  SELECT r_name, row_number() OVER (PARTITION BY r_name ORDER BY date) - 1 AS i, overall_stress_index AS x, unemp AS y
  FROM standin_frame WHERE overall_stress_index IS NOT NULL
), ks AS (
  SELECT CAST(unnest(generate_series(-24, 24)) AS INTEGER) AS k
), pairs AS (
  SELECT a.r_name, ks.k, a.x, b.y FROM o a JOIN ks ON true LEFT JOIN o b ON b.r_name = a.r_name AND b.i = a.i + ks.k
)
SELECT r_name, k AS lag_months,
  CASE WHEN count(y) >= 2 AND stddev_pop(x) FILTER (WHERE y IS NOT NULL) <> 0 AND stddev_pop(y) <> 0
       THEN covar_pop(x, y) / (stddev_pop(x) FILTER (WHERE y IS NOT NULL) * stddev_pop(y)) END AS correlation
FROM pairs GROUP BY 1, 2

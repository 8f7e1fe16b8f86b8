-- needs: overall_stress_index
-- Stacked macro components per overall index row, with edges and weighted contribution.
WITH long AS (
  SELECT geo_id, date, unnest(['Inflation', 'Unemployment', 'GDP growth', 'Confidence']) AS component, unnest([1, 2, 3, 4]) AS position,
    unnest([z_cpi_stress, z_unemp_stress, z_gdp_stress, z_cci_stress]) AS value
  FROM overall_stress_index
)
SELECT geo_id, date, component, CAST(position AS INTEGER) AS position, value,
  coalesce(sum(value) OVER (PARTITION BY geo_id, date ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS lower_edge,
  sum(value) OVER (PARTITION BY geo_id, date ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upper_edge,
  0.6 * value / 4 AS weighted_contribution
FROM long

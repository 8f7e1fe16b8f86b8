-- needs: recession_flags
-- Per geography and recession span: months inside, mean and peak inside, and mean outside all spans.
WITH spans AS (
  SELECT DATE '2001-03-01' AS span_start UNION ALL SELECT DATE '2008-10-01' UNION ALL SELECT DATE '2020-03-01'
), geos AS (
  SELECT geo_id, avg(overall_stress_index) FILTER (WHERE NOT in_recession) AS mean_out FROM recession_flags GROUP BY geo_id
), inside AS (
  SELECT geo_id, span_start, count(*) AS months, avg(overall_stress_index) AS mean_in, max(overall_stress_index) AS max_in,
    min(date) FILTER (WHERE overall_stress_index = mx) AS peak_date
  FROM (SELECT *, max(overall_stress_index) OVER (PARTITION BY geo_id, span_start) AS mx FROM recession_flags WHERE in_recession)
  GROUP BY 1, 2
)
SELECT g.geo_id, s.span_start, coalesce(i.months, 0) AS months, i.mean_in, i.max_in, i.peak_date, g.mean_out
FROM geos g JOIN spans s ON true LEFT JOIN inside i ON i.geo_id = g.geo_id AND i.span_start = s.span_start

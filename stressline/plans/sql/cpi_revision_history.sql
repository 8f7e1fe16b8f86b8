-- First and latest release of every price observation and how its number moved.
WITH r AS (
  SELECT vector, ref_date, released_at,
    max(CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE) END) AS number
  FROM price_index_obs GROUP BY 1, 2, 3
), s AS (
  SELECT vector, ref_date, count(*) AS versions, min(released_at) AS first_released_at, max(released_at) AS last_released_at
  FROM r GROUP BY 1, 2
)
SELECT s.vector, s.ref_date, s.versions, s.first_released_at, s.last_released_at, f.number AS first_number, l.number AS last_number,
  l.number - f.number AS revision
FROM s
JOIN r f ON f.vector IS NOT DISTINCT FROM s.vector AND f.ref_date IS NOT DISTINCT FROM s.ref_date AND f.released_at = s.first_released_at
JOIN r l ON l.vector IS NOT DISTINCT FROM s.vector AND l.ref_date IS NOT DISTINCT FROM s.ref_date AND l.released_at = s.last_released_at

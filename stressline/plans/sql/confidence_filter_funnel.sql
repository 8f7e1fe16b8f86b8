-- Rows per reference area surviving each confidence filter in turn.
WITH f AS (
  SELECT ref_area,
    coalesce(freq = 'M', false) AS f1, coalesce(measure = 'LOCOSP', false) AS f2, coalesce(unit_measure = 'IX', false) AS f3,
    coalesce(activity = '_Z', false) AS f4, coalesce(adjustment = 'NOR', false) AS f5, coalesce(transformation = 'IX', false) AS f6,
    coalesce(time_horiz = '_Z', false) AS f7, coalesce(methodology = 'H', false) AS f8,
    coalesce(regexp_full_match(trim(time_period), '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS f9,
    coalesce(regexp_full_match(trim(obs_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS f10
  FROM sdmx_obs
), c AS (
  SELECT ref_area, count(*) AS s0,
    count(*) FILTER (WHERE f1) AS s1, count(*) FILTER (WHERE f1 AND f2) AS s2, count(*) FILTER (WHERE f1 AND f2 AND f3) AS s3,
    count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4) AS s4, count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4 AND f5) AS s5,
    count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4 AND f5 AND f6) AS s6,
    count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4 AND f5 AND f6 AND f7) AS s7,
    count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4 AND f5 AND f6 AND f7 AND f8) AS s8,
    count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4 AND f5 AND f6 AND f7 AND f8 AND f9) AS s9,
    count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4 AND f5 AND f6 AND f7 AND f8 AND f9 AND f10) AS s10
  FROM f GROUP BY ref_area
)
SELECT ref_area, CAST(unnest(range(11)) AS INTEGER) AS step,
  unnest(['all', 'freq', 'measure', 'unit_measure', 'activity', 'adjustment', 'transformation', 'time_horiz', 'methodology', 'monthly_period', 'number']) AS filter_name,
  unnest([s0, s1, s2, s3, s4, s5, s6, s7, s8, s9, s10]) AS rows
FROM c

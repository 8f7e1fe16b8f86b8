-- Per geography and column, the label identifying the headline unemployment series, and its rule.
WITH cand AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ref_date, geo, dguid, labour_force_characteristics, gender, age_group, statistics, data_type, uom, scalar_factor, vector, terminated, decimals
      ORDER BY released_at DESC, number DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS number
          FROM labour_force_obs)
  ) WHERE rn = 1 AND regexp_matches(labour_force_characteristics, '(?i)Unemployment rate') AND regexp_matches(data_type, '(?i)Seasonally adjusted')
), long AS (
  SELECT geo, 'gender' AS col, gender AS v FROM cand
  UNION ALL SELECT geo, 'age_group', age_group FROM cand
  UNION ALL SELECT geo, 'statistics', statistics FROM cand
  UNION ALL SELECT geo, 'data_type', data_type FROM cand
  UNION ALL SELECT geo, 'uom', uom FROM cand
), cnt AS (
  SELECT geo, col, v, count(*) AS n FROM long GROUP BY ALL
), pref AS (
  SELECT geo, col, v FROM (
    SELECT *, row_number() OVER (PARTITION BY geo, col ORDER BY pr) AS rk FROM (
      SELECT geo, col, v, CASE
        WHEN col = 'gender' AND v = 'Both sexes' THEN 0
        WHEN col = 'age_group' AND v = '15 years and over' THEN 0
        WHEN col = 'statistics' AND v = 'Estimate' THEN 0
        WHEN col = 'statistics' AND v = 'Value' THEN 1
        WHEN col = 'data_type' AND v = 'Unemployment rate' THEN 0 END AS pr
      FROM cnt) WHERE pr IS NOT NULL) WHERE rk = 1
), pat AS (
  SELECT geo, col, v FROM (
    SELECT *, row_number() OVER (PARTITION BY geo, col ORDER BY n DESC, v) AS rk FROM cnt
    WHERE v IS NOT NULL AND regexp_matches(v, CASE col
      WHEN 'gender' THEN '(?i)\bBoth sexes\b|Total'
      WHEN 'age_group' THEN '(?i)15 years'
      WHEN 'statistics' THEN '(?i)\bEstimate\b|Value'
      WHEN 'data_type' THEN '(?i)Unemployment rate'
      ELSE '(?i)Percent|%' END)) WHERE rk = 1
)
SELECT k.geo, k.col AS column_name, coalesce(p.v, q.v) AS label,
  CASE WHEN p.v IS NOT NULL THEN 'preferred' WHEN q.v IS NOT NULL THEN 'pattern' END AS rule
FROM (SELECT DISTINCT geo, col FROM cnt) k
LEFT JOIN pref p ON k.geo = p.geo AND k.col = p.col
LEFT JOIN pat q ON k.geo = q.geo AND k.col = q.col

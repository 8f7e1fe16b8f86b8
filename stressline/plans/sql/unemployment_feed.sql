-- Helper view: rows of each geography's used unemployment tier before repeated months collapse.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ref_date, geo, dguid, labour_force_characteristics, gender, age_group, statistics, data_type, uom, scalar_factor, vector, terminated, decimals
      ORDER BY released_at DESC, number DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS number
          FROM labour_force_obs)
  ) WHERE rn = 1 AND regexp_matches(labour_force_characteristics, '(?i)Unemployment rate')
), cand AS (
  SELECT * FROM cur WHERE regexp_matches(data_type, '(?i)Seasonally adjusted')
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
), labels AS (
  SELECT k.geo, k.col, coalesce(p.v, q.v) AS label
  FROM (SELECT DISTINCT geo, col FROM cnt) k
  LEFT JOIN pref p ON k.geo = p.geo AND k.col = p.col
  LEFT JOIN pat q ON k.geo = q.geo AND k.col = q.col
), lw AS (
  SELECT geo,
    max(label) FILTER (WHERE col = 'gender') AS l_gender,
    max(label) FILTER (WHERE col = 'age_group') AS l_age,
    max(label) FILTER (WHERE col = 'statistics') AS l_stat,
    max(label) FILTER (WHERE col = 'data_type') AS l_type,
    max(label) FILTER (WHERE col = 'uom') AS l_uom
  FROM labels GROUP BY geo
), flagged AS (
  SELECT u.geo, CAST(u.ref_date || '-01' AS DATE) AS date, u.number,
    coalesce(regexp_matches(u.data_type, '(?i)Seasonally adjusted'), false) AS sa,
    coalesce(regexp_matches(u.age_group, '(?i)15 years'), false) AS age
  FROM cur u LEFT JOIN lw ON u.geo = lw.geo
  WHERE (l_gender IS NULL OR u.gender = l_gender) AND (l_age IS NULL OR u.age_group = l_age)
    AND (l_stat IS NULL OR u.statistics = l_stat) AND (l_type IS NULL OR u.data_type = l_type)
    AND (l_uom IS NULL OR u.uom = l_uom)
    AND regexp_full_match(u.ref_date, '[0-9]{4}-(0[1-9]|1[0-2])') AND u.number IS NOT NULL
), has AS (
  SELECT geo, bool_or(sa) AS h FROM flagged WHERE sa OR age GROUP BY geo
)
SELECT f.geo, f.date, f.number FROM flagged f JOIN has USING (geo) WHERE (h AND sa) OR (NOT h AND age)

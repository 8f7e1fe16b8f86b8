-- Helper view: filtered monthly confidence rows before repeated months collapse.
WITH cur AS (
  SELECT *, trim(time_period) AS tp,
    CASE WHEN regexp_full_match(trim(obs_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(obs_value) AS DOUBLE) END AS number
  FROM sdmx_obs
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY structure_id, ref_area, freq, measure, unit_measure, activity, adjustment, transformation, time_horiz, methodology, tp, unit_mult, decimals
    ORDER BY released_at DESC, number DESC NULLS LAST) AS rn
  FROM cur
)
SELECT ref_area, CAST(tp || '-01' AS DATE) AS date, number
FROM ranked
WHERE rn = 1 AND freq = 'M' AND measure = 'LOCOSP' AND unit_measure = 'IX' AND activity = '_Z' AND adjustment = 'NOR'
  AND transformation = 'IX' AND time_horiz = '_Z' AND methodology = 'H'
  AND regexp_full_match(tp, '[0-9]{4}-(0[1-9]|1[0-2])') AND number IS NOT NULL

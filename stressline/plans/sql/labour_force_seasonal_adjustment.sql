-- Unadjusted labour force series with their seasonal factors: distance from the centred twelve-month mean.
WITH cur AS (
  SELECT *, row_number() OVER (
    PARTITION BY ref_date, geo, dguid, labour_force_characteristics, gender, age_group, statistics, data_type, uom, scalar_factor, vector, terminated, decimals
    ORDER BY released_at DESC, number DESC NULLS LAST) AS rn
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS number
        FROM labour_force_obs)
), months AS (
  SELECT geo, labour_force_characteristics, gender, age_group, statistics, uom, CAST(ref_date || '-01' AS DATE) AS date, max(number) AS value
  FROM cur
  WHERE rn = 1 AND data_type = 'Unadjusted' AND number IS NOT NULL AND regexp_full_match(ref_date, '[0-9]{4}-(0[1-9]|1[0-2])')
  GROUP BY ALL
), series AS (
  SELECT *, dense_rank() OVER (ORDER BY geo, labour_force_characteristics, gender, age_group, statistics, uom) AS id FROM months
), trends AS (
  SELECT a.id, a.date, sum(CASE WHEN abs(date_diff('month', a.date, b.date)) = 6 THEN b.value / 2 ELSE b.value END) / 12 AS trend
  FROM series a JOIN series b ON a.id = b.id AND b.date BETWEEN a.date - INTERVAL 6 MONTH AND a.date + INTERVAL 6 MONTH
  GROUP BY ALL HAVING count(*) = 13
), raw AS (
  SELECT id, month(date) AS m, avg(value - trend) AS factor FROM series JOIN trends USING (id, date) GROUP BY ALL
), centred AS (
  SELECT id, m, factor - avg(factor) OVER (PARTITION BY id) AS seasonal_factor, count(*) OVER (PARTITION BY id) AS n FROM raw
)
SELECT geo, labour_force_characteristics, gender, age_group, statistics, uom, date, value, seasonal_factor, value - seasonal_factor AS adjusted_value
FROM series JOIN centred ON series.id = centred.id AND month(date) = m WHERE n = 12

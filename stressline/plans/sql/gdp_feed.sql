-- Helper view: eligible growth rows before repeated months collapse.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS number
  FROM gdp_industry_obs
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ref_date, geo, dguid, seasonal_adjustment, prices, naics, estimates, uom, scalar_factor, vector, terminated, decimals
    ORDER BY released_at DESC, number DESC NULLS LAST) AS rn
  FROM cur
)
  SELECT geo, CAST(ref_date || '-01' AS DATE) AS date, number FROM ranked
  WHERE rn = 1 AND contains(lower(naics), 'all industries') AND contains(lower(seasonal_adjustment), 'seasonally adjusted')
    AND contains(lower(prices), 'chained') AND contains(lower(estimates), 'gross domestic product at basic prices')
    AND regexp_full_match(ref_date, '[0-9]{4}-(0[1-9]|1[0-2])') AND number IS NOT NULL

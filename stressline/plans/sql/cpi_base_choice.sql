-- Per geography, the active all-items base with the most recent data.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS number
  FROM price_index_obs
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ref_date, geo, dguid, products_and_product_groups, uom, uom_id, scalar_factor, scalar_id, vector, coordinate, terminated, decimals
    ORDER BY released_at DESC, number DESC NULLS LAST) AS rn
  FROM cur
), per_uom AS (
  SELECT geo, uom, max(CAST(ref_date || '-01' AS DATE)) AS latest FROM ranked
  WHERE rn = 1 AND products_and_product_groups = 'All-items' AND contains(uom, '=100') AND terminated IS NULL
    AND regexp_full_match(ref_date, '[0-9]{4}-(0[1-9]|1[0-2])') AND number IS NOT NULL
  GROUP BY geo, uom
)
SELECT geo, uom, latest AS latest_date, CAST(bases AS INTEGER) AS bases FROM (
  SELECT *, row_number() OVER (PARTITION BY geo ORDER BY latest DESC, uom) AS rk, count(*) OVER (PARTITION BY geo) AS bases FROM per_uom
) WHERE rk = 1

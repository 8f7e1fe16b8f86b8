-- Helper view: rows of each geography's chosen price base, before repeated months collapse.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS number
  FROM price_index_obs
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ref_date, geo, dguid, products_and_product_groups, uom, uom_id, scalar_factor, scalar_id, vector, coordinate, terminated, decimals
    ORDER BY released_at DESC, number DESC NULLS LAST) AS rn
  FROM cur
), elig AS (
  SELECT geo, uom, CAST(ref_date || '-01' AS DATE) AS date, number FROM ranked
  WHERE rn = 1 AND products_and_product_groups = 'All-items' AND contains(uom, '=100') AND terminated IS NULL
    AND regexp_full_match(ref_date, '[0-9]{4}-(0[1-9]|1[0-2])') AND number IS NOT NULL
), per_uom AS (
  SELECT geo, uom, max(date) AS latest FROM elig GROUP BY geo, uom
), base AS (
  SELECT geo, uom FROM (SELECT *, row_number() OVER (PARTITION BY geo ORDER BY latest DESC, uom) AS rn FROM per_uom) WHERE rn = 1
)
SELECT e.geo, e.date, e.number FROM elig e JOIN base b ON e.geo = b.geo AND e.uom = b.uom

-- Year-on-year change of every price series.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ref_date, geo, dguid, products_and_product_groups, uom, uom_id, scalar_factor, scalar_id, vector, coordinate, terminated, decimals ORDER BY released_at DESC, number DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS number FROM price_index_obs)
  ) WHERE rn = 1 AND regexp_full_match(ref_date, '[0-9]{4}-(0[1-9]|1[0-2])') AND number IS NOT NULL
), m AS (
  SELECT geo, products_and_product_groups, uom, CAST(ref_date || '-01' AS DATE) AS date, max(number) AS x FROM cur GROUP BY 1, 2, 3, 4
), l AS (
  SELECT *, lag(x, 12) OVER (PARTITION BY geo, products_and_product_groups, uom ORDER BY date) AS x12 FROM m
)
SELECT geo, products_and_product_groups, uom, date, 100 * (x / x12 - 1) AS yoy_pct FROM l WHERE x12 IS NOT NULL AND x12 <> 0

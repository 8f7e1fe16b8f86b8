-- Per table and release month: first publications, revisions and plain repeats.
WITH p AS (
  SELECT 'price_index_obs' AS table_name, released_at, copies,
    min(released_at) OVER (PARTITION BY ref_date, geo, dguid, products_and_product_groups, uom, uom_id, scalar_factor, scalar_id, vector, coordinate, terminated, decimals) AS first_at
  FROM (SELECT *, count(*) AS copies FROM price_index_obs GROUP BY ALL)
), l AS (
  SELECT 'labour_force_obs' AS table_name, released_at, copies,
    min(released_at) OVER (PARTITION BY ref_date, geo, dguid, labour_force_characteristics, gender, age_group, statistics, data_type, uom, scalar_factor, vector, terminated, decimals) AS first_at
  FROM (SELECT *, count(*) AS copies FROM labour_force_obs GROUP BY ALL)
), g AS (
  SELECT 'gdp_industry_obs' AS table_name, released_at, copies,
    min(released_at) OVER (PARTITION BY ref_date, geo, dguid, seasonal_adjustment, prices, naics, estimates, uom, scalar_factor, vector, terminated, decimals) AS first_at
  FROM (SELECT *, count(*) AS copies FROM gdp_industry_obs GROUP BY ALL)
), s AS (
  SELECT 'sdmx_obs' AS table_name, released_at, copies,
    min(released_at) OVER (PARTITION BY structure_id, ref_area, freq, measure, unit_measure, activity, adjustment, transformation, time_horiz, methodology, time_period, unit_mult, decimals) AS first_at
  FROM (SELECT *, count(*) AS copies FROM sdmx_obs GROUP BY ALL)
), allrows AS (SELECT * FROM p UNION ALL SELECT * FROM l UNION ALL SELECT * FROM g UNION ALL SELECT * FROM s)
SELECT table_name, CAST(date_trunc('month', released_at) AS DATE) AS release_month,
  CAST(sum(CASE WHEN released_at = first_at THEN 1 ELSE 0 END) AS BIGINT) AS first_rows,
  CAST(sum(CASE WHEN released_at = first_at THEN 0 ELSE 1 END) AS BIGINT) AS revision_rows,
  CAST(sum(copies - 1) AS BIGINT) AS repeat_rows
FROM allrows GROUP BY 1, 2

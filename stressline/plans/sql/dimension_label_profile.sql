-- Every label of every profiled dimension column with its rows and distinct places.
WITH long AS (
  SELECT 'price_index_obs' AS table_name, geo AS place, unnest(['products_and_product_groups', 'uom', 'status', 'terminated']) AS column_name,
    unnest([products_and_product_groups, uom, status, terminated]) AS label FROM price_index_obs
  UNION ALL
  SELECT 'labour_force_obs', geo, unnest(['labour_force_characteristics', 'gender', 'age_group', 'statistics', 'data_type', 'uom']),
    unnest([labour_force_characteristics, gender, age_group, statistics, data_type, uom]) FROM labour_force_obs
  UNION ALL
  SELECT 'gdp_industry_obs', geo, unnest(['seasonal_adjustment', 'prices', 'naics', 'estimates']),
    unnest([seasonal_adjustment, prices, naics, estimates]) FROM gdp_industry_obs
  UNION ALL
  SELECT 'sdmx_obs', ref_area, unnest(['freq', 'measure', 'unit_measure', 'activity', 'adjustment', 'transformation', 'time_horiz', 'methodology']),
    unnest([freq, measure, unit_measure, activity, adjustment, transformation, time_horiz, methodology]) FROM sdmx_obs
)
SELECT table_name, column_name, label, count(*) AS rows, count(DISTINCT place) AS places FROM long GROUP BY 1, 2, 3

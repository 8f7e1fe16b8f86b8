-- Place labels and codes matching no geography, with the geography equal to the trimmed label.
WITH labels AS (
  SELECT 'price_index_obs' AS table_name, geo AS label, 'name' AS kind FROM price_index_obs
  UNION ALL SELECT 'labour_force_obs', geo, 'name' FROM labour_force_obs
  UNION ALL SELECT 'gdp_industry_obs', geo, 'name' FROM gdp_industry_obs
  UNION ALL SELECT 'sdmx_obs', ref_area, 'code' FROM sdmx_obs
  UNION ALL SELECT 'market_daily_obs', market, 'code' FROM market_daily_obs
), counts AS (
  SELECT table_name, label, kind, count(*) AS rows FROM labels GROUP BY ALL
)
SELECT c.table_name, c.label, c.rows, n.ref AS nearest
FROM counts c
LEFT JOIN (SELECT geo_name AS ref, 'name' AS kind FROM geo_units UNION ALL SELECT geo_code, 'code' FROM geo_units) n
  ON n.kind = c.kind AND n.ref = regexp_replace(c.label, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{0085}]+$', '', 'g')
WHERE NOT EXISTS (
  SELECT 1 FROM geo_units g WHERE (c.kind = 'name' AND g.geo_name = c.label) OR (c.kind = 'code' AND g.geo_code = c.label))

-- Landed rows breaking a feed's format rules, one row per offending row and reason.
WITH src AS (
  SELECT 'price_index_obs' AS table_name, geo AS entity, ref_date AS period_text, value AS value_text, released_at AS published,
    NOT coalesce(regexp_full_match(ref_date, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS bad_period,
    NOT (coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) OR trim(value) IN ('', '..', '...', 'x', 'F')) AS bad_value
  FROM price_index_obs
  UNION ALL
  SELECT 'labour_force_obs', geo, ref_date, value, released_at,
    NOT coalesce(regexp_full_match(ref_date, '[0-9]{4}-(0[1-9]|1[0-2])'), false),
    NOT (coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) OR trim(value) IN ('', '..', '...', 'x', 'F'))
  FROM labour_force_obs
  UNION ALL
  SELECT 'gdp_industry_obs', geo, ref_date, value, released_at,
    NOT coalesce(regexp_full_match(ref_date, '[0-9]{4}-(0[1-9]|1[0-2])'), false),
    NOT (coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) OR trim(value) IN ('', '..', '...', 'x', 'F'))
  FROM gdp_industry_obs
  UNION ALL
  SELECT 'sdmx_obs', ref_area, time_period, obs_value, released_at,
    NOT coalesce(regexp_full_match(trim(time_period), '[0-9]{4}(-(0[1-9]|1[0-2])|-Q[1-4])?'), false),
    NOT (coalesce(regexp_full_match(trim(obs_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) OR trim(obs_value) IN ('', 'NaN'))
  FROM sdmx_obs
  UNION ALL
  SELECT 'market_daily_obs', market, obs_date, value, loaded_at,
    NOT (coalesce(regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AND TRY_CAST(obs_date AS DATE) IS NOT NULL),
    NOT (coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) OR trim(value) IN ('', '.', 'Bank holiday'))
  FROM market_daily_obs
), reasons AS (
  SELECT table_name, entity, period_text, value_text, published, 'bad_period' AS reason FROM src WHERE bad_period
  UNION ALL SELECT table_name, entity, period_text, value_text, published, 'bad_value' FROM src WHERE bad_value
  UNION ALL SELECT table_name, entity, period_text, value_text, published, 'padded_label' FROM src
    WHERE entity <> regexp_replace(entity, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{0085}]+$', '', 'g')
), reps AS (
  SELECT table_name, entity, period_text, value_text, published, c FROM (
    SELECT 'price_index_obs' AS table_name, geo AS entity, ref_date AS period_text, value AS value_text, released_at AS published, c
    FROM (SELECT *, count(*) AS c FROM price_index_obs GROUP BY ALL)
    UNION ALL
    SELECT 'labour_force_obs', geo, ref_date, value, released_at, c FROM (SELECT *, count(*) AS c FROM labour_force_obs GROUP BY ALL)
    UNION ALL
    SELECT 'gdp_industry_obs', geo, ref_date, value, released_at, c FROM (SELECT *, count(*) AS c FROM gdp_industry_obs GROUP BY ALL)
    UNION ALL
    SELECT 'sdmx_obs', ref_area, time_period, obs_value, released_at, c FROM (SELECT *, count(*) AS c FROM sdmx_obs GROUP BY ALL)
    UNION ALL
    SELECT 'market_daily_obs', market, obs_date, value, loaded_at, c FROM (SELECT *, count(*) AS c FROM market_daily_obs GROUP BY ALL)
  ) WHERE c > 1
)
SELECT * FROM reasons
UNION ALL
SELECT table_name, entity, period_text, value_text, published, 'repeat' FROM reps, range(1, c)

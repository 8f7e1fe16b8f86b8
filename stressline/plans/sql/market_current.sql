-- Helper view: current rows of the daily market table with a valid day (used by the market queries).
SELECT * FROM (
  SELECT market, series_id, obs_date, day, number, row_number() OVER (PARTITION BY market, series_id, obs_date ORDER BY loaded_at DESC, number DESC NULLS LAST) AS rn
  FROM (
    SELECT *, TRY_CAST(obs_date AS DATE) AS day,
      CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS number
    FROM market_daily_obs WHERE regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  ) WHERE day IS NOT NULL
) WHERE rn = 1

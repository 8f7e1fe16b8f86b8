-- Current value of every market series and day, with versions and whether it was corrected.
SELECT market, series_id, obs_date, value, loaded_at, number, versions, corrected FROM (
  SELECT *, row_number() OVER (PARTITION BY market, series_id, obs_date ORDER BY loaded_at DESC, number DESC NULLS LAST, value ASC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY market, series_id, obs_date) AS versions,
    count(DISTINCT value) OVER (PARTITION BY market, series_id, obs_date) >= 2 AS corrected
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS number FROM market_daily_obs)
) WHERE rn = 1

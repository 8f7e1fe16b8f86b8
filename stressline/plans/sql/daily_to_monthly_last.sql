-- needs: market_current
-- Month-end value of every daily series.
SELECT market, series_id, CAST(date_trunc('month', day) AS DATE) AS date, max(day) AS last_obs_date, arg_max(number, day) AS value
FROM market_current WHERE number IS NOT NULL GROUP BY 1, 2, 3

-- needs: market_current
-- Month-end policy rate, preferring the month-end series over the daily one.
WITH src AS (
  SELECT market, CASE WHEN bool_or(series_id = 'STATIC_ATABLE_V39079') THEN 'STATIC_ATABLE_V39079' ELSE 'V39079' END AS source_series
  FROM market_current WHERE series_id IN ('STATIC_ATABLE_V39079', 'V39079') GROUP BY market
)
SELECT c.market, CAST(date_trunc('month', c.day) AS DATE) AS date, arg_max(c.number, c.day) AS policy_rate_pct, any_value(s.source_series) AS source_series
FROM market_current c JOIN src s ON c.market = s.market AND c.series_id = s.source_series
WHERE c.number IS NOT NULL
GROUP BY 1, 2

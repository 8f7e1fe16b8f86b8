-- needs: market_current
-- Monthly mean volatility close, empty months inside the span kept as NULL.
WITH m AS (
  SELECT market, CAST(date_trunc('month', day) AS DATE) AS date, avg(number) AS v
  FROM market_current WHERE series_id = 'VIXCLS' AND number IS NOT NULL GROUP BY 1, 2
), span AS (
  SELECT market, min(date) AS lo, max(date) AS hi FROM m GROUP BY 1
), grid AS (
  SELECT market, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS date FROM span
)
SELECT g.market, g.date, m.v AS vix_monthly FROM grid g LEFT JOIN m ON g.market = m.market AND g.date = m.date

-- needs: market_current
-- Monthly mean of every daily series with empty months inside the span.
WITH m AS (
  SELECT market, series_id, CAST(date_trunc('month', day) AS DATE) AS date, avg(number) AS v, count(*) AS n
  FROM market_current WHERE number IS NOT NULL GROUP BY 1, 2, 3
), span AS (
  SELECT market, series_id, min(date) AS lo, max(date) AS hi FROM m GROUP BY 1, 2
), grid AS (
  SELECT market, series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS date FROM span
)
SELECT g.market, g.series_id, g.date, m.v AS value, CAST(coalesce(m.n, 0) AS BIGINT) AS days
FROM grid g LEFT JOIN m ON g.market = m.market AND g.series_id = m.series_id AND g.date = m.date

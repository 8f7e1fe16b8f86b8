-- needs: market_current
-- 10-year minus 2-year yield on each month's latest day with both.
WITH days AS (
  SELECT market, day,
    max(number) FILTER (WHERE series_id = 'BD.CDN.10YR.DQ.YLD') AS y10,
    max(number) FILTER (WHERE series_id = 'BD.CDN.2YR.DQ.YLD') AS y2
  FROM market_current WHERE number IS NOT NULL GROUP BY 1, 2
)
SELECT market, CAST(date_trunc('month', day) AS DATE) AS date, arg_max(y10 - y2, day) AS yield_curve_slope_10y_2y_pct
FROM days WHERE y10 IS NOT NULL AND y2 IS NOT NULL GROUP BY 1, 2

-- needs: stress_lead_lag
-- Per geography, the lag of the largest correlation (ties: smallest absolute lag, then negative).
SELECT geo_id, lag_months AS peak_lag, correlation AS peak_correlation, lag_months > 0 AS leads FROM (
  SELECT *, row_number() OVER (PARTITION BY geo_id ORDER BY correlation DESC, abs(lag_months), lag_months) AS rk
  FROM stress_lead_lag WHERE correlation IS NOT NULL
) WHERE rk = 1

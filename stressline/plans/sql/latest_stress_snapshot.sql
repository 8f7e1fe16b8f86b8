-- needs: overall_stress_index
-- Latest index month per geography, its three indices and the change since the previous index month.
WITH r AS (
  SELECT geo_id, date, macro_stress_index, financial_stress_index, overall_stress_index,
    row_number() OVER (PARTITION BY geo_id ORDER BY date DESC) AS rk,
    lead(overall_stress_index) OVER (PARTITION BY geo_id ORDER BY date DESC) AS prev
  FROM overall_stress_index
)
SELECT geo_id, date, macro_stress_index, financial_stress_index, overall_stress_index, overall_stress_index - prev AS overall_change
FROM r WHERE rk = 1

-- needs: stress_frame
-- Rows per geography at each stage from panel to overall index.
SELECT geo_id, count(*) AS panel_rows, count(macro_stress_index) AS macro_rows, count(financial_stress_index) AS financial_rows,
  count(overall_stress_index) AS overall_rows
FROM stress_frame GROUP BY geo_id

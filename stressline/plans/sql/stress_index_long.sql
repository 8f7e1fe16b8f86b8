-- needs: overall_stress_index
-- The three indices in long form per overall index row.
SELECT geo_id, date, unnest(['macro_stress_index', 'financial_stress_index', 'overall_stress_index']) AS series,
  unnest([macro_stress_index, financial_stress_index, overall_stress_index]) AS value
FROM overall_stress_index

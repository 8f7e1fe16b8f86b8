-- needs: overall_stress_index
-- Each month's ten most stressed geographies, ties at the boundary kept.
SELECT date, geo_id, CAST(rk AS INTEGER) AS rank, overall_stress_index FROM (
  SELECT date, geo_id, overall_stress_index, rank() OVER (PARTITION BY date ORDER BY overall_stress_index DESC) AS rk
  FROM overall_stress_index) WHERE rk <= 10

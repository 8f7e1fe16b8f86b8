-- needs: overall_stress_index
-- Overall index rows flagged inside or outside the three recession spans.
SELECT geo_id, date, overall_stress_index,
  CASE WHEN date BETWEEN DATE '2001-03-01' AND DATE '2002-01-01' OR date BETWEEN DATE '2008-10-01' AND DATE '2009-06-01'
            OR date BETWEEN DATE '2020-03-01' AND DATE '2020-04-01' THEN true ELSE false END AS in_recession,
  CASE WHEN date BETWEEN DATE '2001-03-01' AND DATE '2002-01-01' THEN DATE '2001-03-01'
       WHEN date BETWEEN DATE '2008-10-01' AND DATE '2009-06-01' THEN DATE '2008-10-01'
       WHEN date BETWEEN DATE '2020-03-01' AND DATE '2020-04-01' THEN DATE '2020-03-01' END AS span_start
FROM overall_stress_index

-- needs: overall_stress_index
-- Mean overall index over child regions per parent and month.
SELECT g.parent_geo_id, o.date, count(*) AS children, avg(o.overall_stress_index) AS mean_overall
FROM overall_stress_index o JOIN geo_units g ON o.geo_id = g.geo_id
WHERE g.parent_geo_id IS NOT NULL GROUP BY 1, 2

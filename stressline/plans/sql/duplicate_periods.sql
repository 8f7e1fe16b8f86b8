-- needs: cpi_feed, unemployment_feed, gdp_feed, confidence_feed
-- Months occurring more than once in the rows feeding each indicator, before they collapse.
SELECT 'cpi_inflation_yoy' AS indicator, geo AS entity, date, count(*) AS n FROM cpi_feed GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'unemployment_rate_sa', geo, date, count(*) FROM unemployment_feed GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'gdp_growth_mom', geo, date, count(*) FROM gdp_feed GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'consumer_confidence_monthly', ref_area, date, count(*) FROM confidence_feed GROUP BY 2, 3 HAVING count(*) > 1

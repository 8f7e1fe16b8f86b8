-- needs: cpi_inflation_yoy, unemployment_rate_sa, gdp_growth_mom, consumer_confidence_monthly, policy_rate_monthly, yield_slope_monthly, volatility_monthly_avg
-- The seven indicators side by side on the months all seven have.
SELECT g.geo_id, c.date, c.cpi_inflation_yoy_pct, u.unemployment_rate_sa_pct, d.real_gdp_growth_mom_pct,
  f.consumer_confidence_index, p.policy_rate_pct, s.yield_curve_slope_10y_2y_pct, v.vix_monthly
FROM geo_units g
JOIN cpi_inflation_yoy c ON c.geo = g.geo_name
JOIN unemployment_rate_sa u ON u.geo = g.geo_name AND u.date = c.date
JOIN gdp_growth_mom d ON d.geo = g.geo_name AND d.date = c.date
JOIN consumer_confidence_monthly f ON f.ref_area = g.geo_code AND f.date = c.date
JOIN policy_rate_monthly p ON p.market = g.geo_code AND p.date = c.date
JOIN yield_slope_monthly s ON s.market = g.geo_code AND s.date = c.date
JOIN volatility_monthly_avg v ON v.market = g.geo_code AND v.date = c.date

-- needs: indicator_panel
-- The raw panel in long form, NULL values kept.
SELECT geo_id, date,
  unnest(['cpi_inflation_yoy_pct', 'unemployment_rate_sa_pct', 'real_gdp_growth_mom_pct', 'consumer_confidence_index', 'policy_rate_pct',
          'yield_curve_slope_10y_2y_pct', 'vix_monthly']) AS series,
  unnest([cpi_inflation_yoy_pct, unemployment_rate_sa_pct, real_gdp_growth_mom_pct, consumer_confidence_index, policy_rate_pct,
          yield_curve_slope_10y_2y_pct, vix_monthly]) AS value
FROM indicator_panel

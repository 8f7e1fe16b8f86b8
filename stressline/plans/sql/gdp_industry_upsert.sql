-- Current version of every observation of gdp_industry_obs, with its parsed number and version count.
SELECT ref_date, geo, dguid, seasonal_adjustment, prices, naics, estimates, uom, scalar_factor, vector, terminated, decimals, value, status, symbol, released_at, number, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY ref_date, geo, dguid, seasonal_adjustment, prices, naics, estimates, uom, scalar_factor, vector, terminated, decimals
      ORDER BY released_at DESC, number DESC NULLS LAST, value ASC NULLS LAST, status ASC NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY ref_date, geo, dguid, seasonal_adjustment, prices, naics, estimates, uom, scalar_factor, vector, terminated, decimals) AS versions
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS number FROM gdp_industry_obs)
) WHERE rn = 1

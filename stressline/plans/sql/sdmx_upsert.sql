-- Current version of every observation of sdmx_obs, with its parsed number and version count.
SELECT structure_id, ref_area, freq, measure, unit_measure, activity, adjustment, transformation, time_horiz, methodology, time_period, unit_mult, decimals, obs_value, obs_status, released_at, number, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY structure_id, ref_area, freq, measure, unit_measure, activity, adjustment, transformation, time_horiz, methodology, time_period, unit_mult, decimals
      ORDER BY released_at DESC, number DESC NULLS LAST, obs_value ASC NULLS LAST, obs_status ASC NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY structure_id, ref_area, freq, measure, unit_measure, activity, adjustment, transformation, time_horiz, methodology, time_period, unit_mult, decimals) AS versions
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(obs_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(obs_value) AS DOUBLE) END AS number FROM sdmx_obs)
) WHERE rn = 1

WITH s AS (
  SELECT DISTINCT p.full_name, p.birth_year, e.event_date, g.group_name, g.length_km, r.result_time
  FROM race_results r JOIN race_events e USING (event_id) JOIN group_params g ON g.group_id = r.group_id
  JOIN participants p USING (participant_id)
  WHERE g.length_km > 0 AND regexp_full_match(r.result_time, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND r.result_time <> '00:00:00'),
b AS (
  SELECT full_name, birth_year, CAST(floor(length_km / 5) * 5 AS INTEGER) AS band_km, year(event_date) AS season, count(*) AS starts,
         sum(CAST(result_time[1:2] AS INTEGER) * 3600 + CAST(result_time[4:5] AS INTEGER) * 60 + CAST(result_time[7:8] AS INTEGER))
           / CAST(sum(length_km) AS DOUBLE) AS pace
  FROM s GROUP BY ALL)
SELECT *, pace / lag(pace) OVER (PARTITION BY full_name, birth_year, band_km ORDER BY season) AS change FROM b

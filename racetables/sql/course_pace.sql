WITH t AS (
  SELECT group_id,
         CAST(substring(result_time, 1, 2) AS INTEGER) * 3600 + CAST(substring(result_time, 4, 2) AS INTEGER) * 60
           + CAST(substring(result_time, 7, 2) AS INTEGER) AS sec
  FROM race_results WHERE regexp_full_match(result_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')),
c AS (SELECT group_id, count(*) AS finishers, min(sec) AS best_seconds, avg(sec) AS mean_seconds FROM t GROUP BY group_id)
SELECT g.group_id, e.event_date, e.event_name, g.group_name, g.cp, g.length_km,
       coalesce(c.finishers, 0) AS finishers, c.best_seconds, c.mean_seconds,
       c.best_seconds / CASE WHEN g.length_km > 0 THEN CAST(g.length_km AS DOUBLE) END AS best_pace,
       c.mean_seconds / CASE WHEN g.length_km > 0 THEN CAST(g.length_km AS DOUBLE) END AS mean_pace
FROM group_params g
LEFT JOIN race_events e ON g.event_id = e.event_id
LEFT JOIN c ON c.group_id = g.group_id

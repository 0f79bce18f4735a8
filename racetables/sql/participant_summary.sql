WITH per AS (
  SELECT r.participant_id, count(*) AS starts, count(*) FILTER (WHERE r.finish_position = 1) AS wins,
         min(e.event_date) AS first_date, max(e.event_date) AS last_date
  FROM race_results r LEFT JOIN race_events e ON r.event_id = e.event_id
  GROUP BY r.participant_id)
SELECT p.full_name, p.birth_year, count(*) AS keys,
       CAST(coalesce(sum(per.starts), 0) AS BIGINT) AS starts, CAST(coalesce(sum(per.wins), 0) AS BIGINT) AS wins,
       min(per.first_date) AS first_date, max(per.last_date) AS last_date,
       list_sort(list_distinct(flatten(list(coalesce(p.team, []))))) AS teams
FROM participants p LEFT JOIN per ON p.participant_id = per.participant_id
GROUP BY p.full_name, p.birth_year

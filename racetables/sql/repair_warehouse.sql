WITH ev AS (
  SELECT event_id, min(event_id) OVER (PARTITION BY event_date, event_name, city) AS kept FROM race_events),
g AS (
  SELECT g.group_id, coalesce(ev.kept, g.event_id) AS event_id, g.group_name, g.cp, g.length_km
  FROM group_params g LEFT JOIN ev ON ev.event_id = g.event_id),
gr AS (
  SELECT group_id, min(group_id) OVER (PARTITION BY event_id, group_name, cp, length_km) AS kept FROM g),
pa AS (
  SELECT participant_id, min(participant_id) OVER (PARTITION BY full_name, birth_year) AS kept FROM participants),
r AS (
  SELECT r.result_id, coalesce(ev.kept, r.event_id) AS event_id, coalesce(gr.kept, r.group_id) AS group_id,
         coalesce(pa.kept, r.participant_id) AS participant_id, r.position_number, r.qualification, r.bib_number,
         r.finish_position, r.result_time, r.time_gap
  FROM race_results r
  LEFT JOIN ev ON ev.event_id = r.event_id
  LEFT JOIN gr ON gr.group_id = r.group_id
  LEFT JOIN pa ON pa.participant_id = r.participant_id)
SELECT * FROM r
QUALIFY row_number() OVER (PARTITION BY event_id, group_id, participant_id ORDER BY result_id) = 1

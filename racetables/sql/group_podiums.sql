SELECT r.result_id, e.event_date, e.event_name, g.group_name, r.finish_position, p.full_name, p.birth_year, r.result_time
FROM race_results r
JOIN race_events e ON r.event_id = e.event_id
JOIN group_params g ON r.group_id = g.group_id
JOIN participants p ON r.participant_id = p.participant_id
WHERE r.finish_position IN (1, 2, 3)

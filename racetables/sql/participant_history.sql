SELECT r.result_id, p.full_name, p.birth_year, e.event_date, e.event_name, e.city, g.group_name, g.cp, g.length_km,
       r.finish_position, r.result_time
FROM race_results r
JOIN race_events e ON r.event_id = e.event_id
JOIN group_params g ON r.group_id = g.group_id
JOIN participants p ON r.participant_id = p.participant_id

SELECT g.group_id, e.event_date, e.event_name, g.group_name, g.cp, g.length_km,
       (SELECT count(*) FROM race_results r WHERE r.group_id = g.group_id) AS starters
FROM group_params g LEFT JOIN race_events e ON g.event_id = e.event_id

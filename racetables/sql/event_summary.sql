SELECT e.event_id, e.event_date, e.event_name, e.city,
       (SELECT count(*) FROM group_params g WHERE g.event_id = e.event_id) AS courses,
       (SELECT count(*) FROM race_results r WHERE r.event_id = e.event_id) AS results,
       (SELECT count(DISTINCT r.participant_id) FROM race_results r WHERE r.event_id = e.event_id) AS athletes
FROM race_events e

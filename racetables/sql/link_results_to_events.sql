WITH e AS (SELECT DISTINCT substring(event_name, 1, 100) AS event_name, event_date, substring(city, 1, 50) AS city FROM raw_events)
SELECT e.event_name, e.city, r.event_date, r.group_name, r.position_number, r.full_name, r.team,
       substring(r.qualification, 1, 10) AS qualification, r.bib_number, r.birth_year,
       r.finish_position, r.result_time, r.time_gap
FROM raw_results r JOIN e ON r.event_date = e.event_date

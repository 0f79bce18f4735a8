WITH e AS (SELECT DISTINCT substring(event_name, 1, 100) AS event_name, event_date, substring(city, 1, 50) AS city FROM raw_events),
     g AS (SELECT DISTINCT event_date, substring(group_name, 1, 20) AS group_name, cp, length_km FROM raw_distances)
SELECT e.event_name, e.event_date, e.city, g.group_name, g.cp, g.length_km
FROM g JOIN e ON g.event_date = e.event_date

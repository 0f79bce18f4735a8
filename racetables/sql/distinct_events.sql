SELECT DISTINCT substring(event_name, 1, 100) AS event_name, event_date, substring(city, 1, 50) AS city
FROM raw_events

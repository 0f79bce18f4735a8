SELECT event_date, count(*) AS events
FROM (SELECT DISTINCT substring(event_name, 1, 100) AS event_name, event_date, substring(city, 1, 50) AS city FROM raw_events)
WHERE event_date IS NOT NULL
GROUP BY event_date HAVING count(*) > 1

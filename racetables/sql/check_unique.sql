WITH e AS (SELECT DISTINCT substring(event_name, 1, 100) AS event_name, event_date, substring(city, 1, 50) AS city FROM raw_events),
     g AS (SELECT DISTINCT event_date, substring(group_name, 1, 20) AS group_name, cp, length_km FROM raw_distances),
     f AS (
       SELECT r.event_date, e.event_name, e.city, r.group_name, g.cp, g.length_km, r.full_name, r.birth_year
       FROM raw_results r
       JOIN e ON r.event_date = e.event_date
       JOIN g ON g.event_date = e.event_date AND g.group_name = r.group_name
       WHERE r.full_name IS NOT NULL AND r.birth_year IS NOT NULL)
SELECT event_date, event_name, city, group_name, cp, length_km, full_name, birth_year, count(*) AS n
FROM f GROUP BY ALL HAVING count(*) > 1

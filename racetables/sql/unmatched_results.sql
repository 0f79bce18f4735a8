WITH e AS (SELECT DISTINCT substring(event_name, 1, 100) AS event_name, event_date, substring(city, 1, 50) AS city FROM raw_events),
     g AS (SELECT DISTINCT event_date, substring(group_name, 1, 20) AS group_name, cp, length_km FROM raw_distances),
     dg AS (SELECT DISTINCT g.event_date, g.group_name FROM g JOIN e ON g.event_date = e.event_date),
     r AS (SELECT event_date, group_name, position_number, full_name, team, substring(qualification, 1, 10) AS qualification,
                  bib_number, birth_year, finish_position, result_time, time_gap FROM raw_results),
     flagged AS (
       SELECT r.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM e WHERE e.event_date = r.event_date) THEN 'no_event'
              WHEN NOT EXISTS (SELECT 1 FROM dg WHERE dg.event_date = r.event_date AND dg.group_name = r.group_name) THEN 'no_course'
              WHEN r.full_name IS NULL OR r.birth_year IS NULL THEN 'no_participant'
         END AS reason
       FROM r)
SELECT * FROM flagged WHERE reason IS NOT NULL

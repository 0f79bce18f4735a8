SELECT 'raw_events' AS table_name, 'event_date' AS column_name, count(*) FILTER (WHERE event_date IS NULL) AS violations FROM raw_events
UNION ALL
SELECT 'raw_results', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM raw_results

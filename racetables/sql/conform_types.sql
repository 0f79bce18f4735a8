SELECT 'raw_events' AS table_name, 'event_name' AS column_name, count(*) FILTER (WHERE length(event_name) > 100) AS overflow FROM raw_events
UNION ALL SELECT 'raw_events', 'city', count(*) FILTER (WHERE length(city) > 50) FROM raw_events
UNION ALL SELECT 'raw_distances', 'group_name', count(*) FILTER (WHERE length(group_name) > 20) FROM raw_distances
UNION ALL SELECT 'raw_distances', 'cp', count(*) FILTER (WHERE cp NOT BETWEEN -32768 AND 32767) FROM raw_distances
UNION ALL SELECT 'raw_distances', 'length_km', count(*) FILTER (WHERE abs(CAST(printf('%.2f', CAST(length_km AS DOUBLE)) AS DOUBLE)) >= 10000) FROM raw_distances
UNION ALL SELECT 'raw_results', 'qualification', count(*) FILTER (WHERE length(qualification) > 10) FROM raw_results
UNION ALL SELECT 'raw_results', 'result_time', count(*) FILTER (WHERE length(result_time) > 20) FROM raw_results
UNION ALL SELECT 'raw_results', 'time_gap', count(*) FILTER (WHERE length(time_gap) > 20) FROM raw_results
UNION ALL SELECT 'raw_results', 'bib_number', count(*) FILTER (WHERE bib_number NOT BETWEEN -32768 AND 32767) FROM raw_results
UNION ALL SELECT 'raw_results', 'birth_year', count(*) FILTER (WHERE birth_year NOT BETWEEN -32768 AND 32767) FROM raw_results
UNION ALL SELECT 'raw_results', 'finish_position', count(*) FILTER (WHERE finish_position NOT BETWEEN -32768 AND 32767) FROM raw_results

SELECT DISTINCT event_date, substring(group_name, 1, 20) AS group_name, cp, length_km
FROM raw_distances

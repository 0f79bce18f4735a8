SELECT 'race_events' AS table_name, event_id AS row_id,
       min(event_id) OVER (PARTITION BY event_date, event_name, city) AS first_id
FROM race_events QUALIFY event_id > first_id
UNION ALL
SELECT 'group_params', group_id, min(group_id) OVER (PARTITION BY event_id, group_name, cp, length_km) AS first_id
FROM group_params QUALIFY group_id > first_id
UNION ALL
SELECT 'participants', participant_id, min(participant_id) OVER (PARTITION BY full_name, birth_year) AS first_id
FROM participants QUALIFY participant_id > first_id

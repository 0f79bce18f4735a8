SELECT 'group_params' AS table_name, 'event_id' AS column_name, g.group_id AS row_id, g.event_id AS missing_id
FROM group_params g WHERE g.event_id IS NOT NULL AND g.event_id NOT IN (SELECT event_id FROM race_events WHERE event_id IS NOT NULL)
UNION ALL
SELECT 'race_results', 'event_id', r.result_id, r.event_id FROM race_results r
WHERE r.event_id IS NOT NULL AND r.event_id NOT IN (SELECT event_id FROM race_events WHERE event_id IS NOT NULL)
UNION ALL
SELECT 'race_results', 'group_id', r.result_id, r.group_id FROM race_results r
WHERE r.group_id IS NOT NULL AND r.group_id NOT IN (SELECT group_id FROM group_params WHERE group_id IS NOT NULL)
UNION ALL
SELECT 'race_results', 'participant_id', r.result_id, r.participant_id FROM race_results r
WHERE r.participant_id IS NOT NULL AND r.participant_id NOT IN (SELECT participant_id FROM participants WHERE participant_id IS NOT NULL)

WITH p AS (
  SELECT 'participants' AS table_name, participant_id, full_name, birth_year FROM participants
  UNION ALL SELECT 'partner_participants', participant_id, full_name, birth_year FROM partner_participants),
g AS (
  SELECT replace(lower(full_name), 'ё', 'е') AS alike, birth_year, min(participant_id) AS first_id, count(DISTINCT full_name) AS spellings
  FROM p GROUP BY ALL HAVING count(DISTINCT full_name) > 1)
SELECT p.table_name, p.participant_id, p.full_name, p.birth_year, g.first_id, g.spellings
FROM p JOIN g ON replace(lower(p.full_name), 'ё', 'е') = g.alike AND p.birth_year IS NOT DISTINCT FROM g.birth_year

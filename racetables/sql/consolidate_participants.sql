WITH k AS (
  SELECT full_name, birth_year, min(participant_id) AS canonical_id FROM participants GROUP BY full_name, birth_year),
t AS (
  SELECT p.full_name, p.birth_year, list_sort(list_distinct(flatten(list(coalesce(p.team, []))))) AS teams
  FROM participants p GROUP BY p.full_name, p.birth_year)
SELECT p.participant_id, k.canonical_id, t.teams
FROM participants p
JOIN k ON p.full_name IS NOT DISTINCT FROM k.full_name AND p.birth_year IS NOT DISTINCT FROM k.birth_year
JOIN t ON p.full_name IS NOT DISTINCT FROM t.full_name AND p.birth_year IS NOT DISTINCT FROM t.birth_year

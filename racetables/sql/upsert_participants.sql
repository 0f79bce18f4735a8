WITH batch AS (
  SELECT full_name, birth_year, list(team) FILTER (WHERE team IS NOT NULL) AS teams
  FROM (SELECT DISTINCT full_name, substring(team, 1, 50) AS team, birth_year FROM raw_results)
  GROUP BY full_name, birth_year),
allrows AS (
  SELECT full_name, CAST(birth_year AS INTEGER) AS birth_year, coalesce(team, []) AS teams, true AS stored FROM participants
  UNION ALL
  SELECT full_name, birth_year, teams, false FROM batch)
SELECT full_name, birth_year, list_sort(list_distinct(flatten(list(teams)))) AS teams, NOT bool_or(stored) AS is_new
FROM allrows GROUP BY full_name, birth_year

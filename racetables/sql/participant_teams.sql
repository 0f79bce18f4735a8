SELECT full_name, birth_year,
       list_sort(list_distinct(list(team) FILTER (WHERE team IS NOT NULL))) AS teams
FROM (SELECT DISTINCT full_name, substring(team, 1, 50) AS team, birth_year FROM raw_results)
GROUP BY full_name, birth_year

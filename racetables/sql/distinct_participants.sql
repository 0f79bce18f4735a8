SELECT DISTINCT full_name, substring(team, 1, 50) AS team, birth_year
FROM raw_results

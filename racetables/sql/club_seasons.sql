WITH r AS (
  SELECT substring(team, 1, 50) AS team, year(event_date) AS season, full_name, birth_year, finish_position
  FROM raw_results WHERE team <> '' AND event_date IS NOT NULL)
SELECT team, season, count(*) AS starts,
       (SELECT count(*) FROM (SELECT DISTINCT full_name, birth_year FROM r r2 WHERE r2.team = r.team AND r2.season = r.season)) AS athletes,
       count(*) FILTER (WHERE finish_position = 1) AS wins,
       count(*) FILTER (WHERE finish_position BETWEEN 1 AND 3) AS podiums
FROM r GROUP BY team, season

WITH days AS (
  SELECT DISTINCT full_name, birth_year, event_date
  FROM race_results JOIN race_events USING (event_id) JOIN participants USING (participant_id)
), seasons AS (
  SELECT full_name, birth_year, year(event_date) AS season, count(*) AS days FROM days GROUP BY ALL
), starts AS (
  SELECT *, season - 1 IS DISTINCT FROM lag(season) OVER (PARTITION BY full_name, birth_year ORDER BY season) AS fresh FROM seasons
), numbered AS (
  SELECT *, sum(fresh::int) OVER (PARTITION BY full_name, birth_year ORDER BY season) AS run FROM starts
), runs AS (
  SELECT full_name, birth_year, run, min(season) AS first_season, max(season) AS last_season, count(*) AS seasons, sum(days) AS race_days
  FROM numbered GROUP BY full_name, birth_year, run
)
SELECT full_name, birth_year, first_season, last_season, seasons, race_days,
  first_season - lag(last_season) OVER (PARTITION BY full_name, birth_year ORDER BY run) - 1 AS missed
FROM runs

WITH e AS (SELECT DISTINCT substring(event_name, 1, 100) AS event_name, event_date, substring(city, 1, 50) AS city FROM raw_events),
enc AS (
  SELECT *, concat_ws('|',
      CASE WHEN event_name IS NULL THEN '~' ELSE length(event_name) || ':' || event_name END,
      CASE WHEN event_date IS NULL THEN '~' ELSE length(CAST(event_date AS VARCHAR)) || ':' || CAST(event_date AS VARCHAR) END,
      CASE WHEN city IS NULL THEN '~' ELSE length(city) || ':' || city END) AS s
  FROM e)
SELECT event_name, event_date, city, CAST(('0x' || substring(md5(s), 1, 15)) AS BIGINT) AS event_key FROM enc

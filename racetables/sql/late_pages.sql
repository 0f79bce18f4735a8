WITH p AS (
  SELECT page_name, min(arrived_at) AS arrived_at,
         CASE WHEN regexp_matches(substring(page_name, 1, 8), '^[0-9]{8}$')
              THEN try_strptime(substring(page_name, 1, 8), '%Y%m%d')::DATE END AS event_date
  FROM protocol_pages GROUP BY page_name),
d AS (
  SELECT *, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS run_date FROM p),
r AS (
  SELECT run_date, count(*) AS run_pages, count(*) FILTER (run_date - event_date >= 14) AS run_late FROM d GROUP BY run_date)
SELECT d.page_name, d.event_date, d.arrived_at, d.run_date, d.run_date - d.event_date AS delay_days, r.run_pages, r.run_late
FROM d JOIN r USING (run_date) WHERE d.run_date - d.event_date >= 14

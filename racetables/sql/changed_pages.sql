SELECT page_name, count(DISTINCT content) AS versions, min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived,
       page_name IN (SELECT page_name FROM page_log WHERE page_name IS NOT NULL) AS logged
FROM protocol_pages GROUP BY page_name HAVING count(DISTINCT content) > 1

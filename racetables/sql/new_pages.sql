SELECT page_name, max(arrived_at) AS arrived_at, arg_max(content, arrived_at) AS content
FROM protocol_pages
WHERE page_name NOT IN (SELECT page_name FROM page_log WHERE page_name IS NOT NULL)
GROUP BY page_name

WITH latest AS (
  SELECT page_name, arg_max(content, arrived_at) AS content FROM protocol_pages GROUP BY page_name),
groups AS (
  SELECT content, min(page_name) AS same_as, count(*) AS n FROM latest WHERE octet_length(content) > 0 GROUP BY content)
SELECT l.page_name, g.same_as FROM latest l JOIN groups g ON l.content = g.content WHERE g.n > 1

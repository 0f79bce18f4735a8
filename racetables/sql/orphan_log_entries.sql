SELECT log_id, page_name, log_date FROM page_log l
WHERE page_name IS NULL OR NOT EXISTS (SELECT 1 FROM protocol_pages p WHERE p.page_name = l.page_name)

SELECT DISTINCT page_name,
       CASE WHEN regexp_matches(substring(page_name, 1, 8), '^[0-9]{8}$')
            THEN try_strptime(substring(page_name, 1, 8), '%Y%m%d')::DATE END AS event_date
FROM protocol_pages

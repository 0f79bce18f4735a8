SELECT DISTINCT page_name,
       strftime(CASE WHEN regexp_matches(substring(page_name, 1, 8), '^[0-9]{8}$')
            THEN try_strptime(substring(page_name, 1, 8), '%Y%m%d')::DATE END, '%d.%m.%Y') AS date_label
FROM protocol_pages

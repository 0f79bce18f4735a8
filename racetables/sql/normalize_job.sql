SELECT event_date, group_name, position_number, full_name, team,
       substring(qualification, 1, 10) AS qualification,
       bib_number, birth_year, finish_position, result_time, time_gap
FROM raw_results

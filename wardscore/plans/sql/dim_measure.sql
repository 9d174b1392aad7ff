SELECT DISTINCT measure_id, source_measure_id, start_day AS measure_start_date, end_day AS measure_end_date
FROM $keyed_rows

SELECT DISTINCT country_id, 'USA' AS country_name, state, city, zip AS zip_code
FROM $keyed_rows

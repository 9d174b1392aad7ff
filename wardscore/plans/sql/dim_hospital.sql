SELECT DISTINCT hospital_id, provider_id, country_id, hospital_name, city, location
FROM $keyed_rows

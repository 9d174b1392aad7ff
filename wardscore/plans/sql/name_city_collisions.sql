SELECT hospital_name, city, count(DISTINCT provider_id) AS providers, count(DISTINCT state) AS states,
    count(DISTINCT location) AS locations, count(*) AS raw_rows
FROM survey_raw
WHERE hospital_name IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
HAVING providers >= 2

WITH rates AS $provider_rates,
repaired AS (
    SELECT hospital_id, survey_response_rate_float AS old_rate,
        least(
            (SELECT min(rate) FROM rates WHERE rates.provider_id = f.provider_id),
            (SELECT min(rate) FROM rates WHERE rates.provider_number = f.provider_number)
        ) AS new_rate
    FROM $provider_facts AS f
)
SELECT hospital_id, count(*) AS fact_rows, new_rate AS survey_response_rate_float,
    count(*) FILTER (old_rate IS DISTINCT FROM new_rate) AS changed_rows
FROM repaired
GROUP BY hospital_id, new_rate

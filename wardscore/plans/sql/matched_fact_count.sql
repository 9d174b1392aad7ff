SELECT count(*) AS total_rows,
    count(*) FILTER (provider_number IN (SELECT provider_number FROM $provider_rates)) AS matched_rows
FROM $provider_facts

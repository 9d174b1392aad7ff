SELECT provider_number, count(provider_id) AS spellings
FROM $provider_rates
GROUP BY provider_number

SELECT DISTINCT provider_id
FROM survey_raw ANTI JOIN $provider_facts USING (provider_id)

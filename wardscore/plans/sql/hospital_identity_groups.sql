WITH RECURSIVE sightings AS (
    SELECT DISTINCT provider_id, phone_number, hospital_name, city, state FROM survey_raw WHERE provider_id IS NOT NULL
),
links (here, there) AS (
    SELECT a.provider_id, b.provider_id FROM sightings AS a JOIN sightings AS b USING (phone_number)
    WHERE phone_number <> ''
    UNION
    SELECT a.provider_id, b.provider_id FROM sightings AS a JOIN sightings AS b USING (hospital_name, city, state)
    WHERE hospital_name <> '' AND city <> '' AND state <> ''
),
reached (provider_id, other) AS (
    SELECT provider_id, provider_id FROM sightings
    UNION
    SELECT provider_id, there FROM reached JOIN links ON here = other
)
SELECT provider_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY provider_id

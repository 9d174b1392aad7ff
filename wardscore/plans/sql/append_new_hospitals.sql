WITH unknown AS (
    SELECT r.provider_id, min(g.country_id) AS country_id, r.hospital_name, r.city, r.location
    FROM $typed_rows AS r
    ANTI JOIN stored_hospital AS h
        ON [h.provider_id, h.hospital_name, h.city, h.location]
        IS NOT DISTINCT FROM [r.provider_id, r.hospital_name, r.city, r.location]
    LEFT JOIN stored_geography AS g ON [g.state, g.city, g.zip_code] IS NOT DISTINCT FROM [r.state, r.city, r.zip]
    GROUP BY ALL
)
SELECT hospital_id, hospital_id AS stored_id, * EXCLUDE (hospital_id) FROM stored_hospital
UNION ALL
SELECT
    (SELECT coalesce(max(hospital_id), 0) FROM stored_hospital) + row_number() OVER (
        ORDER BY provider_id NULLS FIRST, hospital_name NULLS FIRST, city NULLS FIRST, location NULLS FIRST
    ),
    NULL,
    *
FROM unknown

WITH periods AS (
    SELECT provider_id, start_day, hospital_name, address
    FROM $typed_rows
    WHERE provider_id IS NOT NULL AND start_day IS NOT NULL
    GROUP BY provider_id, start_day, hospital_name, address
    QUALIFY row_number() OVER (
        PARTITION BY provider_id, start_day ORDER BY count(*) DESC, hospital_name NULLS FIRST, address NULLS FIRST
    ) = 1
),
changes AS (
    SELECT * FROM periods
    QUALIFY [hospital_name, address]
        IS DISTINCT FROM lag([hospital_name, address]) OVER (PARTITION BY provider_id ORDER BY start_day)
)
SELECT provider_id, (row_number() OVER timeline)::INTEGER AS version, hospital_name, address,
    start_day AS valid_from, lead(start_day) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY provider_id ORDER BY start_day)

WITH winners AS $winning_updates,
merged AS (
    SELECT * FROM $typed_rows ANTI JOIN winners USING (provider_id, source_measure_id, start_day, end_day)
    UNION ALL BY NAME
    SELECT * EXCLUDE (submitted_at, received_at, versions) FROM winners
)
SELECT * EXCLUDE (surveys, stars, rate, linear_mean, answer, start_day, end_day, zip) FROM merged

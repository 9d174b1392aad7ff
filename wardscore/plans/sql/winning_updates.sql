SELECT *, count(DISTINCT update_id) OVER result AS versions
FROM $typed_updates
WHERE provider_id IS NOT NULL AND source_measure_id IS NOT NULL
    AND start_day IS NOT NULL AND end_day IS NOT NULL AND submitted_at IS NOT NULL
WINDOW result AS (PARTITION BY provider_id, source_measure_id, start_day, end_day)
QUALIFY row_number() OVER (result ORDER BY submitted_at DESC, update_id DESC) = 1

SELECT * FROM survey_raw
ORDER BY ALL NULLS FIRST
LIMIT 50

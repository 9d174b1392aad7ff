-- One row per hospital and score, missing ones included, beside the hospital's overall score.
SELECT hospital_id, state, score, value, target
FROM (SELECT *, overall_score AS target FROM $present_scores)
UNPIVOT INCLUDE NULLS (value FOR score IN (COLUMNS('_score')))

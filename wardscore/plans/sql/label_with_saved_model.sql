WITH model_rows AS (
    SELECT *, true AS training FROM $present_scores
    UNION ALL
    SELECT *, false FROM $export_hospital_scorecard
)
SELECT hospital_id, zip_code, state, overall_score, expected_overall_score, performance_diff, performance_label
FROM $labelled_rows
WHERE NOT training

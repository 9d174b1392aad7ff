SELECT (row_number() OVER (ORDER BY performance_diff DESC, hospital_id))::INTEGER AS row_no, hospital_id, overall_score,
    expected_overall_score AS predicted_score, performance_diff AS residual, performance_label AS performance
FROM $labelled_hospitals
QUALIFY row_no <= 20

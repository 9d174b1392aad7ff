SELECT side,
    (row_number() OVER (
        PARTITION BY side ORDER BY if(side = 'over', -performance_diff, performance_diff), hospital_id
    ))::INTEGER AS row_no,
    hospital_id, hospital_name, state, overall_score, expected_overall_score, performance_diff
FROM (SELECT *, unnest(['over', 'under']) AS side FROM $labelled_hospitals)
QUALIFY row_no <= 10

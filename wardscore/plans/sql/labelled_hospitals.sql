WITH model_rows AS (SELECT *, true AS training FROM $present_scores)
SELECT * EXCLUDE (training) FROM $labelled_rows

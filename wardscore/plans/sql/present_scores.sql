-- The score table with NaN as null.
SELECT hospital_id, hospital_name, zip_code, state, if(isnan(COLUMNS('_score')), NULL, COLUMNS('_score'))
FROM hospital_scores

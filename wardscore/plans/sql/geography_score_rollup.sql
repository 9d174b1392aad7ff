SELECT ['zip', 'city', 'state', 'nation'][1 + bit_count(grouping(state, city, zip_code))] AS grain,
    state, city, zip_code, count(DISTINCT hospital_id) AS hospitals,
    weighted_avg(linear_mean_value, number_of_completed_surveys) AS overall_score
FROM stored_fact JOIN stored_geography USING (country_id) JOIN stored_survey USING (survey_id)
WHERE linear_mean_value > 0 AND number_of_completed_surveys > 0
    AND contains(lower(survey_question), 'overall hospital rating - linear mean score')
GROUP BY ROLLUP (state, city, zip_code)
HAVING count(*) > 0

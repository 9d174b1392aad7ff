SELECT number_of_completed_surveys, avg(patient_survey_star_rating) AS avg_star_rating
FROM stored_fact JOIN stored_geography USING (country_id)
WHERE lower(city) = 'velmorra'
GROUP BY ALL

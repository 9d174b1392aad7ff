SELECT patient_survey_star_rating, patient_survey_star_rating_footnote, count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY patient_survey_star_rating))::BIGINT AS rating_rows
FROM survey_raw
GROUP BY patient_survey_star_rating, patient_survey_star_rating_footnote

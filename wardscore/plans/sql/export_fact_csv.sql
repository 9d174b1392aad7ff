SELECT * REPLACE (
    nullif(number_of_completed_surveys_footnote, '') AS number_of_completed_surveys_footnote,
    nullif(survey_response_rate_percent_footnote, '') AS survey_response_rate_percent_footnote
)
FROM stored_fact

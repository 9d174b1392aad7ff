WITH records AS (
    SELECT file_name, [
        nullif(nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''), 'NULL') FOR field IN fields
    ] AS f
    FROM $checked_lines
    WHERE reason IS NULL AND NOT is_header
)
SELECT file_name, f[1] AS provider_id, f[2] AS hospital_name, f[3] AS address, f[4] AS city, f[5] AS state,
    f[6] AS zip_code, f[7] AS county_name, f[8] AS phone_number, f[9] AS source_measure_id, f[10] AS survey_question,
    f[11] AS answer_description, f[12] AS patient_survey_star_rating, f[13] AS patient_survey_star_rating_footnote,
    f[14] AS answer_percent, f[15] AS answer_percent_footnote, f[16] AS linear_mean_value,
    f[17] AS number_of_completed_surveys, f[18] AS number_of_completed_surveys_footnote,
    f[19] AS survey_response_rate_percent, f[20] AS survey_response_rate_percent_footnote,
    f[21] AS measure_start_date, f[22] AS measure_end_date, f[23] AS location
FROM records

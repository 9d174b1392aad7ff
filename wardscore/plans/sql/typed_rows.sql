-- The raw rows, with the values read from their text beside it.
SELECT *,
    CASE WHEN regexp_full_match(trim(number_of_completed_surveys, ' '), '-?[0-9]{1,9}')
        THEN number_of_completed_surveys::BIGINT END AS surveys,
    CASE WHEN regexp_full_match(trim(patient_survey_star_rating, ' '), '-?[0-9]{1,9}')
        THEN patient_survey_star_rating::INTEGER END AS stars,
    CASE WHEN regexp_full_match(trim(survey_response_rate_percent, ' '), '-?[0-9]{1,9}(\.[0-9]+)?')
        THEN survey_response_rate_percent::DOUBLE END AS rate,
    CASE WHEN regexp_full_match(trim(linear_mean_value, ' '), '-?[0-9]{1,9}(\.[0-9]+)?')
        THEN linear_mean_value::DOUBLE END AS linear_mean,
    CASE WHEN regexp_full_match(trim(answer_percent, ' '), '-?[0-9]{1,9}(\.[0-9]+)?')
        THEN answer_percent::DOUBLE END AS answer,
    CASE WHEN regexp_full_match(trim(measure_start_date, ' '), '\d\d/\d\d/(\d\d|\d{4})')
            AND measure_start_date NOT LIKE '%/0000%'
        THEN try_strptime(regexp_replace(trim(measure_start_date), '/(\d\d)\z', '/20\1'), '%m/%d/%Y')::DATE
        END AS start_day,
    CASE WHEN regexp_full_match(trim(measure_end_date, ' '), '\d\d/\d\d/(\d\d|\d{4})')
            AND measure_end_date NOT LIKE '%/0000%'
        THEN try_strptime(regexp_replace(trim(measure_end_date), '/(\d\d)\z', '/20\1'), '%m/%d/%Y')::DATE
        END AS end_day,
    CASE WHEN regexp_full_match(zip_code, '[0-9]{1,4}') THEN lpad(zip_code, 5, '0') ELSE zip_code END AS zip
FROM survey_raw

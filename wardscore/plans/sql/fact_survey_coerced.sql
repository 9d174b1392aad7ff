WITH fact_rows AS (
    SELECT * REPLACE (
        try_cast(regexp_replace(number_of_completed_surveys, '(?s)\A *(?:(-?)(\d+))?.*', '\10\2') AS BIGINT) AS surveys,
        try_cast(regexp_replace(patient_survey_star_rating, '(?s)\A *(?:(-?)(\d+))?.*', '\10\2') AS INTEGER) AS stars,
        regexp_replace(survey_response_rate_percent, '(?s)\A *(?:(-?)(\d+(\.\d+)?))?.*', '\10\2')::DOUBLE AS rate,
        regexp_replace(linear_mean_value, '(?s)\A *(?:(-?)(\d+(\.\d+)?))?.*', '\10\2')::DOUBLE AS linear_mean,
        regexp_replace(answer_percent, '(?s)\A *(?:(-?)(\d+(\.\d+)?))?.*', '\10\2')::DOUBLE AS answer
    )
    FROM $keyed_rows
)
SELECT * FROM $described_fact

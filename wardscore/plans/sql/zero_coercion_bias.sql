SELECT state, count(rate) AS strict_rows, avg(rate) AS strict_mean, count(survey_response_rate_percent) AS coerced_rows,
    avg(regexp_replace(survey_response_rate_percent, '(?s)\A *(?:(-?)(\d+(\.\d+)?))?.*', '\10\2')::DOUBLE)
        AS coerced_mean
FROM $typed_rows
GROUP BY state

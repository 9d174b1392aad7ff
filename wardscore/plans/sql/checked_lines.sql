-- Every delivered line, with whether its file is accepted and why the line is rejected, if it is.
WITH lines AS (
    SELECT *,
        line_text = 'Provider ID,Hospital Name,Address,City,State,ZIP Code,County Name,Phone Number,Measure ID,'
            || 'Question,Answer Description,Patient Survey Star Rating,Patient Survey Star Rating Footnote,'
            || 'Answer Percent,Answer Percent Footnote,Linear Mean Value,Number of Completed Surveys,'
            || 'Number of Completed Surveys Footnote,Survey Response Rate Percent,'
            || 'Survey Response Rate Percent Footnote,Measure Start Date,Measure End Date,Location' AS is_header,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM survey_csv_lines
)
SELECT *,
    bool_or(is_header AND line_no = 1) OVER (PARTITION BY file_name) AS accepted,
    CASE
        WHEN NOT accepted THEN 'bad_header'
        WHEN is_header AND line_no <> 1 THEN 'repeated_header'
        WHEN regexp_full_match(line_text, ' *') THEN 'blank'
        WHEN array_to_string(fields, ',') <> line_text THEN 'bad_quoting'
        WHEN len(fields) <> 23 THEN 'field_count'
    END AS reason
FROM lines

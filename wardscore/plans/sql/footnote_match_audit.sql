WITH rows AS (
    SELECT survey_question AS question, answer_description AS answer, patient_survey_star_rating_footnote AS footnote
    FROM survey_raw
),
members AS (SELECT DISTINCT * FROM rows),
matches AS (
    SELECT question,
        (SELECT count(*) FROM members AS m
            WHERE m.question = r.question AND m.answer = r.answer AND m.footnote = r.footnote) AS strictly,
        (SELECT count(*) FROM members AS m WHERE m.question = r.question AND m.answer = r.answer) AS loosely
    FROM rows AS r
)
SELECT question AS survey_question, count(*) AS null_safe_rows,
    sum(strictly)::BIGINT AS strict_rows, sum(loosely)::BIGINT AS ignore_rows
FROM matches
GROUP BY question

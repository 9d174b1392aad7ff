WITH kinds AS (
    SELECT source_measure_id,
        CASE greatest(count(linear_mean), count(answer), count(stars))
            WHEN 0 THEN NULL WHEN count(linear_mean) THEN 'linear' WHEN count(answer) THEN 'answer' ELSE 'star'
        END AS kind,
        regexp_replace(source_measure_id, '_(P\d|A_P|U_P|SN_P|Y_P|N_P|A|SA|D_SD|0_6|7_8|9_10|DN|DY|PY)\z', '') AS stem
    FROM $typed_rows
    WHERE source_measure_id IS NOT NULL
    GROUP BY source_measure_id
)
SELECT source_measure_id, kind,
    (SELECT r.survey_question FROM survey_raw AS r
        WHERE r.source_measure_id = kinds.source_measure_id AND r.survey_question IS NOT NULL
        GROUP BY r.survey_question ORDER BY count(*) DESC, r.survey_question LIMIT 1) AS survey_question,
    if(kind = 'answer' AND stem <> source_measure_id, stem, NULL) AS question_code,
    source_measure_id IN ('PX_ALL_STAR', 'H_STAR_RATING') AS is_summary
FROM kinds

-- The complete model_rows under the least-squares fit of those marked as training. Each step projects one
-- feature out of the later ones and the target, so what remains of the target is the residual.
WITH centred AS (
    SELECT model_rows AS source, training,
        nurse_score - avg(nurse_score) FILTER (training) OVER () AS a,
        doctor_score - avg(doctor_score) FILTER (training) OVER () AS b,
        staff_score - avg(staff_score) FILTER (training) OVER () AS c,
        clean_score - avg(clean_score) FILTER (training) OVER () AS d,
        quiet_score - avg(quiet_score) FILTER (training) OVER () AS e,
        overall_score - avg(overall_score) FILTER (training) OVER () AS y
    FROM model_rows
    WHERE nurse_score + doctor_score + staff_score + clean_score + quiet_score + overall_score IS NOT NULL
),
without_a AS (
    SELECT source, training, a * a / sum(a * a) FILTER (training) OVER () AS hat,
        COLUMNS('^[b-ey]\z')
            - a * sum(a * COLUMNS('^[b-ey]\z')) FILTER (training) OVER () / sum(a * a) FILTER (training) OVER ()
    FROM centred
),
without_b AS (
    SELECT source, training, hat + b * b / sum(b * b) FILTER (training) OVER () AS hat,
        COLUMNS('^[c-ey]\z')
            - b * sum(b * COLUMNS('^[c-ey]\z')) FILTER (training) OVER () / sum(b * b) FILTER (training) OVER ()
    FROM without_a
),
without_c AS (
    SELECT source, training, hat + c * c / sum(c * c) FILTER (training) OVER () AS hat,
        COLUMNS('^[dey]\z')
            - c * sum(c * COLUMNS('^[dey]\z')) FILTER (training) OVER () / sum(c * c) FILTER (training) OVER ()
    FROM without_b
),
without_d AS (
    SELECT source, training, hat + d * d / sum(d * d) FILTER (training) OVER () AS hat,
        COLUMNS('^[ey]\z')
            - d * sum(d * COLUMNS('^[ey]\z')) FILTER (training) OVER () / sum(d * d) FILTER (training) OVER ()
    FROM without_c
),
without_e AS (
    SELECT source,
        1 / count(*) FILTER (training) OVER () + hat + e * e / sum(e * e) FILTER (training) OVER () AS leverage,
        y - e * sum(e * y) FILTER (training) OVER () / sum(e * e) FILTER (training) OVER () AS residual
    FROM without_d
)
SELECT source.*, leverage, source.overall_score - residual AS expected_overall_score, residual AS performance_diff,
    CASE WHEN residual > 2 THEN 'Overperforming' WHEN residual < -2 THEN 'Underperforming' ELSE 'As Expected' END
        AS performance_label
FROM without_e

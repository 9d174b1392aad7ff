WITH cells AS (SELECT * FROM $long_scores WHERE value IS NOT NULL),
pairs AS (
    SELECT a.score, b.score AS other, corr(a.value, b.value) AS r
    FROM cells AS a JOIN cells AS b USING (hospital_id)
    GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
PIVOT (SELECT score, other, r FROM $topics LEFT JOIN pairs USING (score))
ON other IN (
    nurse_score, clean_score, doctor_score, staff_score, quiet_score,
    med_communication_score, discharge_score, care_transition_score, overall_score, recommend_score
) USING max(r)

WITH pairs AS (
    SELECT score, count(*) AS hospitals,
        CASE WHEN min(value) < max(value) AND min(target) < max(target) THEN corr(value, target) END AS r
    FROM $long_scores
    WHERE value + target IS NOT NULL
    GROUP BY score
)
SELECT (row_number() OVER (ORDER BY round(r, 12) DESC NULLS LAST, score))::INTEGER AS row_no,
    score, coalesce(hospitals, 0) AS hospitals, r
FROM $topics LEFT JOIN pairs USING (score)

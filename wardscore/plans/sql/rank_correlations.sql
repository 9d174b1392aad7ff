WITH ranked AS (
    SELECT score,
        rank() OVER (PARTITION BY score ORDER BY value) + count(*) OVER (PARTITION BY score, value) / 2 AS x,
        rank() OVER (PARTITION BY score ORDER BY target) + count(*) OVER (PARTITION BY score, target) / 2 AS y
    FROM $long_scores
    WHERE value + target IS NOT NULL
)
SELECT score, count(x) AS hospitals, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rho
FROM $topics LEFT JOIN ranked USING (score)
WHERE score <> 'overall_score'
GROUP BY score

WITH sums AS (
    SELECT state, score, sum(value) FILTER (score IN scores) AS total, count(*) FILTER (score IN scores) AS weight
    FROM (SELECT *, unnest((SELECT list(score) FROM $topics)) AS score FROM $scored_rows)
    GROUP BY state, score
    HAVING sum(surveys) >= 100
)
PIVOT (SELECT state, score, $rounded_mean AS mean FROM sums)
ON score IN (nurse_score, clean_score, doctor_score, staff_score, quiet_score, overall_score) USING max(mean)

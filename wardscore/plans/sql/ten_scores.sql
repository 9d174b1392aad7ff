-- The rows of group_rows as ten mean scores per group of their other columns, for groups with 100 surveys.
WITH sums AS (
    SELECT * EXCLUDE (value, surveys, scores),
        sum(value) FILTER (score IN scores) AS total, count(*) FILTER (score IN scores) AS weight
    FROM (SELECT *, unnest((SELECT list(score) FROM $topics)) AS score FROM group_rows)
    GROUP BY ALL
    HAVING sum(surveys) >= 100
)
PIVOT (SELECT * EXCLUDE (total, weight), $rounded_mean AS mean FROM sums)
ON score IN (
    nurse_score, clean_score, doctor_score, staff_score, quiet_score,
    med_communication_score, discharge_score, care_transition_score, overall_score, recommend_score
) USING max(mean)

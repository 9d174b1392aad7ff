SELECT hospital_id, state, overall_score,
    rank() OVER (ORDER BY overall_score DESC) AS national_rank,
    rank() OVER (PARTITION BY state ORDER BY overall_score DESC) AS state_rank,
    100 * cume_dist() OVER (ORDER BY overall_score) AS national_percentile
FROM $present_scores
WHERE overall_score IS NOT NULL

SELECT state, count(*) AS hospitals,
    count(*) FILTER (performance_diff > 2) AS overperforming,
    count(*) FILTER (performance_diff < -2) AS underperforming,
    count(*) FILTER (abs(performance_diff) <= 2) AS as_expected,
    avg(performance_diff) AS mean_diff
FROM $labelled_hospitals
GROUP BY state

SELECT hospital_id, leverage,
    performance_diff ** 2 * leverage
        / (6 * sum(performance_diff ** 2) OVER () / (count(*) OVER () - 6) * (1 - leverage) ** 2) AS cooks_distance
FROM $labelled_hospitals

WITH points AS (
    SELECT hospital_id, provider_id, radians(latitude) AS north, radians(longitude) AS east, avg_star_rating
    FROM $hospital_map_points JOIN stored_hospital USING (hospital_id)
    WHERE latitude IS NOT NULL
),
pairs AS (
    SELECT a.hospital_id, b.hospital_id AS neighbour_id, a.avg_star_rating - b.avg_star_rating AS star_gap,
        sin((a.north - b.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2 AS haversine,
        2 * 6371 * asin(sqrt(least(haversine, 1))) AS distance_km
    FROM points AS a, points AS b
    WHERE a.hospital_id <> b.hospital_id AND (a.provider_id = b.provider_id) IS NOT TRUE
)
SELECT hospital_id,
    row_number() OVER (PARTITION BY hospital_id ORDER BY round(distance_km, 7), neighbour_id)::INTEGER AS row_no,
    neighbour_id, distance_km, star_gap
FROM pairs
QUALIFY row_no <= 5

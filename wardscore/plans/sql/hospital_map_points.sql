WITH points AS (
    SELECT hospital_id, hospital_name,
        regexp_extract(
            location, '\( *(-?\d{1,9}(?:\.\d+)?) *, *(-?\d{1,9}(?:\.\d+)?) *\) *\z', ['north', 'east']
        ) AS texts,
        try_cast(texts['north'] AS DOUBLE) AS north,
        try_cast(texts['east'] AS DOUBLE) AS east,
        abs(north) <= 90 AND abs(east) <= 180 AS on_globe
    FROM stored_hospital
)
SELECT hospital_id, hospital_name, if(on_globe, north, NULL) AS latitude, if(on_globe, east, NULL) AS longitude,
    (SELECT avg(patient_survey_star_rating) FROM stored_fact AS f
        WHERE f.hospital_id = points.hospital_id AND patient_survey_star_rating BETWEEN 1 AND 5) AS avg_star_rating
FROM points

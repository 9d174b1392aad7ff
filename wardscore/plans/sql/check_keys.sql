WITH dimensions (table_name, column_name, duplicate_id, duplicate_member) AS (
    SELECT 'stored_geography', 'country_id', count(*) - count(DISTINCT country_id),
        count(*) - count(DISTINCT (country_name, state, city, zip_code))
    FROM stored_geography
    UNION ALL
    SELECT 'stored_hospital', 'hospital_id', count(*) - count(DISTINCT hospital_id),
        count(*) - count(DISTINCT (provider_id, country_id, hospital_name, city, location))
    FROM stored_hospital
    UNION ALL
    SELECT 'stored_measure', 'measure_id', count(*) - count(DISTINCT measure_id),
        count(*) - count(DISTINCT (source_measure_id, measure_start_date, measure_end_date))
    FROM stored_measure
    UNION ALL
    SELECT 'stored_survey', 'survey_id', count(*) - count(DISTINCT survey_id),
        count(*) - count(DISTINCT (survey_question, answer_description, patient_survey_star_rating_footnote))
    FROM stored_survey
),
links (table_name, column_name, null_id, orphan) AS (
    SELECT 'stored_fact', 'country_id', count(*) - count(f.country_id), count(f.country_id) - count(d.country_id)
    FROM stored_fact AS f LEFT JOIN stored_geography AS d USING (country_id)
    UNION ALL
    SELECT 'stored_fact', 'hospital_id', count(*) - count(f.hospital_id), count(f.hospital_id) - count(d.hospital_id)
    FROM stored_fact AS f LEFT JOIN stored_hospital AS d USING (hospital_id)
    UNION ALL
    SELECT 'stored_fact', 'measure_id', count(*) - count(f.measure_id), count(f.measure_id) - count(d.measure_id)
    FROM stored_fact AS f LEFT JOIN stored_measure AS d USING (measure_id)
    UNION ALL
    SELECT 'stored_fact', 'survey_id', count(*) - count(f.survey_id), count(f.survey_id) - count(d.survey_id)
    FROM stored_fact AS f LEFT JOIN stored_survey AS d USING (survey_id)
    UNION ALL
    SELECT 'stored_hospital', 'country_id', count(*) - count(h.country_id), count(h.country_id) - count(d.country_id)
    FROM stored_hospital AS h LEFT JOIN stored_geography AS d USING (country_id)
)
SELECT * FROM dimensions UNPIVOT (bad_rows FOR problem IN (duplicate_id, duplicate_member))
UNION ALL
SELECT * FROM links UNPIVOT (bad_rows FOR problem IN (null_id, orphan))

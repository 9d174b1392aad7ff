-- Every fact row with its provider id, as text and as a number.
SELECT f.*, h.provider_id,
    CASE WHEN regexp_full_match(trim(h.provider_id, ' '), '-?[0-9]{1,9}')
        THEN h.provider_id::BIGINT END AS provider_number
FROM stored_fact AS f LEFT JOIN stored_hospital AS h USING (hospital_id)

-- Each spelling of a raw provider id, with the id as a number and the smallest rate given under it.
SELECT provider_id,
    CASE WHEN regexp_full_match(trim(provider_id, ' '), '-?[0-9]{1,9}') THEN provider_id::BIGINT END AS provider_number,
    min(rate) AS rate
FROM $typed_rows
GROUP BY provider_id

WITH fact_rows AS (SELECT * FROM $keyed_rows WHERE survey_response_rate_percent <> 'Not Available')
SELECT * FROM $described_fact

WITH fact_rows AS $keyed_rows
SELECT * FROM $described_fact

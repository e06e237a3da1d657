WITH source AS (FROM raw_agreements),
${cleaned}
SELECT * FROM cleaned

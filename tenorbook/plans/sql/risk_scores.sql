WITH scored AS (FROM raw_agreements),
${scores}
SELECT * FROM scores

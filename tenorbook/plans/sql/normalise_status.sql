SELECT * REPLACE (lower(status) AS status) FROM raw_agreements

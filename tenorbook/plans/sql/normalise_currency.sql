SELECT * REPLACE (upper(currency) AS currency) FROM raw_agreements

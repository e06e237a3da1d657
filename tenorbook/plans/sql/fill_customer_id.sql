SELECT * REPLACE (coalesce(customer_id, 'UNKNOWN') AS customer_id) FROM raw_agreements

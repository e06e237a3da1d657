WITH source AS (FROM raw_agreements),
${cleaned}
SELECT * EXCLUDE (start_text, end_text, has_date_logic_error, has_payment_error) FROM flagged

WITH source AS (FROM raw_agreements),
${cleaned}
SELECT agreement_id, customer_id, asset_type, start_text AS start_date, end_text AS end_date, monthly_payment,
       currency, status,
       concat_ws(',', if(has_date_error, 'has_date_error', NULL),
                 if(has_date_logic_error, 'has_date_logic_error', NULL),
                 if(has_payment_error, 'has_payment_error', NULL)) AS reasons
FROM flagged WHERE has_date_error OR has_date_logic_error OR has_payment_error

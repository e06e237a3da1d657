WITH ${export_records},
source AS (FROM export_records),
${cleaned},
scored AS (FROM cleaned),
${scores}
SELECT agreement_id, customer_id, asset_type, start_date, end_date, monthly_payment, currency, status,
       has_date_error, has_date_logic_error, has_payment_error, total_exposure
FROM cleaned JOIN scores USING (customer_id)
WHERE asset_type IS NOT NULL

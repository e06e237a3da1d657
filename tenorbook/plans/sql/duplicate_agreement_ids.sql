WITH source AS (SELECT *, r AS raw_row FROM raw_agreements r),
${cleaned}
SELECT agreement_id, count(*) AS row_count, count(DISTINCT raw_row) AS raw_versions,
       count(DISTINCT (customer_id, asset_type, start_date, end_date, monthly_payment, currency, status))
           AS clean_versions,
       concat_ws(',',
           if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
           if(count(DISTINCT [asset_type]) > 1, 'asset_type', NULL),
           if(count(DISTINCT [start_date]) > 1, 'start_date', NULL),
           if(count(DISTINCT [end_date]) > 1, 'end_date', NULL),
           if(count(DISTINCT [monthly_payment]) > 1, 'monthly_payment', NULL),
           if(count(DISTINCT [currency]) > 1, 'currency', NULL),
           if(count(DISTINCT [status]) > 1, 'status', NULL)) AS differing_columns
FROM cleaned WHERE agreement_id IS NOT NULL GROUP BY 1 HAVING row_count > 1

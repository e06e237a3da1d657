WITH ${export_records},
source AS (FROM export_records),
${cleaned},
scored AS (FROM cleaned),
${scores}
SELECT scores.*, count(*) AS record_count,
       count(*) FILTER (has_date_error OR has_date_logic_error OR has_payment_error) AS flagged_count,
       count(asset_type) AS exported_count
FROM scores JOIN cleaned USING (customer_id)
GROUP BY ALL

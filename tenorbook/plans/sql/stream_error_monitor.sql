WITH source AS (SELECT DISTINCT * FROM agreement_changes WHERE NOT is_deleted),
${cleaned}
SELECT received_at::DATE AS received_day, count(*) AS change_count,
       count(*) FILTER (has_date_error) AS date_errors,
       count(*) FILTER (has_date_logic_error) AS date_logic_errors,
       count(*) FILTER (has_payment_error) AS payment_errors,
       count(*) FILTER (has_date_error OR has_date_logic_error OR has_payment_error) AS flagged_count,
       count(*) FILTER (customer_id IS NULL) AS missing_customers, flagged_count * 10 > change_count AS is_alert
FROM flagged GROUP BY 1

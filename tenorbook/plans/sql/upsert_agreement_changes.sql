WITH ${winners},
source AS (FROM winners WHERE NOT is_deleted),
${dates}
SELECT agreement_id, customer_id, asset_type, start_date::DATE AS start_date,
       end_date::DATE AS end_date, monthly_payment,
       upper(currency) AS currency, lower(status) AS status, change_id AS last_change_id
FROM (FROM dated UNION ALL BY NAME FROM agreements ANTI JOIN winners USING (agreement_id))

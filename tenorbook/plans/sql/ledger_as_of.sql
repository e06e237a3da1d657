WITH ${quarter_ends},
source AS (FROM views WHERE view = 'closing'),
${dates}
SELECT agreement_id, customer_id, asset_type, start_date::DATE AS start_date, end_date::DATE AS end_date,
       monthly_payment, currency, status
FROM dated

${dates},
-- The rows of "source" with their error flags, and then normalised as well.
flagged AS (
    SELECT *,
           start_date IS NULL OR end_date IS NULL AS has_date_error,
           (end_date <= start_date) IS TRUE AS has_date_logic_error,
           (monthly_payment <= 0) IS TRUE AS has_payment_error
    FROM dated
),
cleaned AS (
    SELECT * EXCLUDE (start_text, end_text)
             REPLACE (coalesce(customer_id, 'UNKNOWN') AS customer_id, upper(currency) AS currency,
                      lower(status) AS status)
    FROM flagged
)

WITH source AS (FROM raw_agreements),
${cleaned}
UNPIVOT (
    SELECT count(*) FILTER (has_date_error) AS has_date_error,
           count(*) FILTER (has_date_logic_error) AS has_date_logic_error,
           count(*) FILTER (has_payment_error) AS has_payment_error
    FROM cleaned
) ON COLUMNS(*) INTO NAME flag VALUE error_count

-- The account rows with their balance as text if it is a number, and as a number.
balances AS (
    SELECT customer_id AS id, customer_name AS name,
           CASE WHEN regexp_full_match(a.balance, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN trim(a.balance) END AS number_text,
           coalesce(number_text::DOUBLE, 0) AS balance
    FROM customer_accounts a
)

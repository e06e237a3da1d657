WITH exposed AS (
    SELECT customer_id, sum(monthly_payment)::DECIMAL(22, 2) AS total_exposure FROM agreements
    WHERE lower(status) = 'active' AND upper(currency) = 'EUR' AND customer_id IS NOT NULL
    GROUP BY 1 HAVING total_exposure > 0
)
SELECT customer_id, row_number() OVER ranking AS position, total_exposure,
       (sum(total_exposure) OVER ranking)::DECIMAL(22, 2) AS cumulative_exposure,
       cumulative_exposure::DOUBLE / sum(total_exposure) OVER () AS cumulative_share,
       position / count(*) OVER () AS customer_share
FROM exposed WINDOW ranking AS (ORDER BY total_exposure DESC, customer_id)

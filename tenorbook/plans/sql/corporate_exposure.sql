WITH corporate_book AS (
    FROM agreements JOIN customers USING (customer_id)
    WHERE segment = 'CORPORATE' AND status = 'active' AND currency = 'EUR'
)
SELECT customer_id, country, count(*) AS agreement_count, sum(monthly_payment)::DECIMAL(22, 2) AS total_monthly_exposure
FROM corporate_book GROUP BY ALL HAVING agreement_count >= 2

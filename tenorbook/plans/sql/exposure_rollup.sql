SELECT (3 - grouping(country) - grouping(segment) - grouping(asset_type))::INT AS depth,
       upper(currency) AS currency, country, segment, asset_type, count(*) AS agreement_count,
       count(DISTINCT customer_id) AS customer_count, sum(monthly_payment)::DECIMAL(22, 2) AS total_exposure
FROM agreements LEFT JOIN customers USING (customer_id)
WHERE lower(status) = 'active' AND monthly_payment IS NOT NULL
GROUP BY upper(currency), ROLLUP (country, segment, asset_type)

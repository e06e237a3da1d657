WITH ${own_exposure}
SELECT country, row_number() OVER (PARTITION BY country ORDER BY own_exposure DESC, customer_id)::INT AS position,
       customer_id, own_exposure AS total_exposure,
       own_exposure::DOUBLE / sum(own_exposure) OVER (PARTITION BY country) AS country_share
FROM own JOIN customers USING (customer_id) WHERE own_exposure > 0 QUALIFY position <= 10

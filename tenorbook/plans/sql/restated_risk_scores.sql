WITH ${quarter_ends}
SELECT coalesce(customer_id, 'UNKNOWN') AS customer_id,
       coalesce(sum(exposure) FILTER (view = 'reported'), 0)::DECIMAL(22, 2) AS reported_exposure,
       coalesce(sum(exposure) FILTER (view = 'opening'), 0)::DECIMAL(22, 2) AS restated_exposure,
       (restated_exposure - reported_exposure)::DECIMAL(22, 2) AS correction
FROM views GROUP BY 1 HAVING correction <> 0

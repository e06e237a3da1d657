WITH RECURSIVE ${moves},
forecast AS (
    SELECT asset_type, 0 AS months_ahead, state, count(*)::DOUBLE AS amount
    FROM states WHERE observed = DATE '2025-12-01' GROUP BY ALL
    UNION ALL
    SELECT f.asset_type, months_ahead + 1, coalesce(to_state, state), sum(amount * coalesce(share, 1))
    FROM forecast f LEFT JOIN moves m ON m.asset_type IS NOT DISTINCT FROM f.asset_type AND from_state = state
    WHERE months_ahead < 12 GROUP BY ALL
)
SELECT asset_type, months_ahead, wanted AS state,
       coalesce(sum(amount) FILTER (state = wanted), 0) AS expected_agreements
FROM (SELECT *, unnest(['on_time', 'late', 'unpaid']) AS wanted FROM forecast) GROUP BY 1, 2, 3

-- Each agreement's state in each month it is observed, and the moves between consecutive months.
states AS (
    SELECT a.agreement_id, asset_type, observed,
           CASE WHEN bool_or(is_late) THEN 'late' WHEN count(payment_id) > 0 THEN 'on_time' ELSE 'unpaid' END AS state
    FROM (SELECT *, unnest(range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS observed FROM agreements) a
    LEFT JOIN payments p ON p.agreement_id = a.agreement_id AND date_trunc('month', payment_date) = observed
    WHERE observed > start_date AND observed <= end_date
    GROUP BY 1, 2, 3
),
moves AS (
    SELECT a.asset_type, a.state AS from_state, b.state AS to_state, count(*) AS move_count,
           count(*) / sum(count(*)) OVER (PARTITION BY a.asset_type, a.state) AS share
    FROM states a JOIN states b ON b.agreement_id = a.agreement_id AND b.observed = a.observed + INTERVAL 1 MONTH
    GROUP BY 1, 2, 3
)

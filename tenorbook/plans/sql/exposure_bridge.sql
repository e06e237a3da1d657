WITH ${quarter_ends},
causes AS (
    SELECT agreement_id, CASE
        WHEN o.view IS NULL THEN 'new' WHEN c.view IS NULL THEN 'deleted'
        WHEN o.exposure IS NULL THEN 'activated' WHEN c.exposure IS NULL THEN 'deactivated'
        WHEN o.currency IS DISTINCT FROM c.currency THEN 'redenominated'
        WHEN o.exposure <> c.exposure THEN 'repriced' END AS cause
    FROM (FROM views WHERE view = 'opening') o FULL JOIN (FROM views WHERE view = 'closing') c USING (agreement_id)
),
exposed AS (FROM views JOIN causes USING (agreement_id) WHERE view <> 'reported' AND exposure IS NOT NULL),
entries AS (
    SELECT currency, view AS movement, 1 AS sign, exposure FROM exposed
    UNION ALL SELECT currency, cause, if(view = 'opening', -1, 1), exposure FROM exposed WHERE cause IS NOT NULL
)
SELECT currency, movement, sum(sign)::BIGINT AS agreement_count, sum(sign * exposure)::DECIMAL(22, 2) AS total_exposure
FROM entries GROUP BY 1, 2

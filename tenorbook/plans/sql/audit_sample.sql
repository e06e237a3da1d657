WITH strata AS (SELECT *, is_late IS TRUE AS was_late FROM payments LEFT JOIN agreements USING (agreement_id))
SELECT payment_id, asset_type, was_late,
       row_number() OVER (stratum ORDER BY sha256('audit:' || payment_id), payment_id)::INT AS draw_no, amount_paid,
       count(*) OVER stratum / least(count(*) OVER stratum, 50) AS weight
FROM strata WINDOW stratum AS (PARTITION BY asset_type, was_late) QUALIFY draw_no <= 50

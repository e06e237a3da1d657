WITH counted AS (
    SELECT column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_agreements) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (regexp_full_match(cell, ' *')), 0)::BIGINT AS blank_count,
       count(cell) AS distinct_count, max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE raw_agreements)) LEFT JOIN counted USING (column_name)
GROUP BY 1

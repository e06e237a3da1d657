WITH names AS (
    SELECT DISTINCT customer_id, trim(regexp_replace(lower(customer_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM customer_accounts WHERE customer_id IS NOT NULL AND length(name) >= 8
),
-- One edit leaves the first three or the last three characters as they are.
ends AS (SELECT *, unnest([left(name, 3), right(name, 3)]) AS end_of_name FROM names),
candidates AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other_id, a.name AS x, b.name AS y
    FROM ends a JOIN ends b USING (end_of_name)
    WHERE a.customer_id <> b.customer_id AND abs(length(a.name) - length(b.name)) <= 1
),
alike AS (
    SELECT *, (x <> y)::INT AS edits FROM candidates
    WHERE list_bool_or([
        left(x, i - 1) = left(y, i - 1) AND (x[i + 1:] = y[i + 1:] OR x[i + 1:] = y[i:] OR x[i:] = y[i + 1:])
        FOR i IN range(1, length(x) + 2)])
)
SELECT customer_id, count(DISTINCT other_id) AS similar_count, first(other_id ORDER BY edits, other_id) AS nearest_id,
       min(edits) AS edits
FROM alike GROUP BY 1

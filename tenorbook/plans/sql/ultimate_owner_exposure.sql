WITH RECURSIVE ${own_exposure},
owners AS (
    SELECT customer_id, arg_max(linked_customer_id, link_id) AS owner_id FROM links
    WHERE link_type = 'OWNER' AND customer_id <> linked_customer_id GROUP BY 1
),
tree AS (
    SELECT customer_id, [customer_id] AS lineage FROM customers ANTI JOIN owners USING (customer_id)
    UNION ALL
    SELECT o.customer_id, list_append(lineage, o.customer_id) FROM tree t JOIN owners o ON o.owner_id = t.customer_id
),
totals AS (
    SELECT above AS customer_id, sum(own_exposure)::DECIMAL(22, 2) AS tree_exposure
    FROM (SELECT unnest(lineage) AS above, own_exposure FROM tree JOIN own USING (customer_id)) GROUP BY 1
)
SELECT customer_id, lineage[1] AS ultimate_owner_id, (len(lineage) - 1)::INT AS depth, own_exposure, tree_exposure
FROM own LEFT JOIN tree USING (customer_id) LEFT JOIN totals USING (customer_id)

WITH RECURSIVE tree AS (
    SELECT id, id AS root_id, 0 AS depth, amount
    FROM current_orders child
    WHERE NOT EXISTS (SELECT 1 FROM current_orders p WHERE p.id = child.parent_order_id)
    UNION ALL
    SELECT o.id, root_id, depth + 1, o.amount
    FROM tree
    JOIN current_orders o ON o.parent_order_id = tree.id
), families AS (
    SELECT id, root_id, depth, count(*) OVER (PARTITION BY root_id) AS family_orders,
        coalesce(sum(amount) OVER (PARTITION BY root_id), 0)::DOUBLE AS family_amount
    FROM tree
)
SELECT id AS order_id, root_id, depth, family_orders, family_amount
FROM current_orders
LEFT JOIN families USING (id)

SELECT user_id, last_dt, order_count, spend::DOUBLE AS order_amount,
    (1 + 5 * (rank() OVER (ORDER BY last_dt) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT user_id, max(dt) AS last_dt, count(*) AS order_count, coalesce(sum(amount), 0) AS spend
    FROM current_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)

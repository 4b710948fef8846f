WITH counts AS (
    SELECT dt, h.hour, count(*) FILTER (o.hour = h.hour) AS order_count
    FROM current_orders o
    JOIN day_hours h ON true
    GROUP BY dt, h.hour
), centred AS (
    SELECT *, median(order_count) OVER (PARTITION BY hour) AS usual FROM counts
)
SELECT *, median(abs(order_count - usual)) OVER (PARTITION BY hour) AS spread,
    (order_count - usual) / greatest(spread, 1) AS score, abs(score) > 5 AS unusual
FROM centred

SELECT created::DATE AS dt, strftime(created, '%H') AS hour, count(*) AS order_count,
    coalesce(sum(amount), 0)::DOUBLE AS order_amount
FROM (SELECT * FROM order_messages QUALIFY seq = max(seq) OVER (PARTITION BY id))
GROUP BY ALL

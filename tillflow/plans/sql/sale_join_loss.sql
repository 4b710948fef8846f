WITH o AS (
    SELECT * FROM order_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), l AS (
    SELECT * FROM line_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), gaps AS (
    SELECT l.*, (epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) / 1e6 AS delay
    FROM l
    LEFT JOIN o ON o.id = l.order_id
)
SELECT make_timestamp(epoch_us(arrived_at))::DATE AS dt,
    CASE WHEN delay IS NULL THEN 'no_order' WHEN abs(delay) <= 5 THEN 'within_5s'
        WHEN abs(delay) <= 60 THEN 'within_1m' WHEN abs(delay) <= 3600 THEN 'within_1h'
        ELSE 'lost' END AS band,
    count(*) AS line_count, count(*) FILTER (delay < 0) AS line_first,
    coalesce(sum(price * quantity), 0)::DOUBLE AS amount
FROM gaps
GROUP BY ALL

WITH stays AS (
    SELECT * FROM order_changes
    WHERE change_type <> 'DELETE' AND status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY seq, row_no)
), steps AS (
    SELECT lag(status) OVER history AS from_status, status AS to_status,
        epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER history) AS micros
    FROM stays
    WINDOW history AS (PARTITION BY id ORDER BY seq, row_no)
)
SELECT from_status, to_status, count(*) AS moves, sum(micros) / count(*) / 1e6 AS mean_seconds,
    max(micros) / 1e6 AS max_seconds
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL

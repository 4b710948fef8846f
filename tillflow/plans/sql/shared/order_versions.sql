-- The order rows that have an id and a well-formed creation time.
SELECT *, created::DATE AS dt, strftime(created, '%H') AS hour
FROM (
    SELECT *,
        try_cast(regexp_extract(create_time,
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIMESTAMP) AS created,
        try_cast(regexp_extract(total_amount,
            '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(14, 2)) AS amount
    FROM order_info
)
WHERE id IS NOT NULL AND created IS NOT NULL

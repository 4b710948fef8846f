-- Each change to an order that names its id, once.
SELECT DISTINCT seq, row_no, arrived_at, change_type, image['id'] AS id,
    image['order_status'] AS status, image['user_id'] AS user_id,
    try_cast(regexp_extract(image['create_time'],
        '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIMESTAMP)::DATE AS dt,
    try_cast(regexp_extract(image['expire_time'],
        '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIMESTAMP) AS expires_at,
    try_cast(regexp_extract(image['total_amount'],
        '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(14, 2)) AS amount
FROM changed_rows
WHERE source_table = 'order_info' AND image['id'] IS NOT NULL

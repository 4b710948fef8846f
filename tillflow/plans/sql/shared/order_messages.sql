-- The usable messages of the order topic.
SELECT * FROM (
    SELECT *, record->>'id' AS id, record->>'user_id' AS user_id,
        try_cast(regexp_extract(record->>'create_time',
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIMESTAMP) AS created,
        try_cast(regexp_extract(record->>'total_amount',
            '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(14, 2)) AS amount
    FROM json_messages
    WHERE topic = 'new_order'
)
WHERE id IS NOT NULL AND created IS NOT NULL

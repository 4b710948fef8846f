-- The usable messages of the order line topic.
SELECT *, record->>'id' AS id, record->>'order_id' AS order_id
FROM json_messages
WHERE topic = 'order_detail' AND (record->>'id') IS NOT NULL

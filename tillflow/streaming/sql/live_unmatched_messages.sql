SELECT seq, topic, id, id AS order_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM order_messages
WHERE seq NOT IN (SELECT order_seq FROM message_pairs)
UNION ALL
SELECT seq, topic, id, order_id, make_timestamp(epoch_us(arrived_at))
FROM line_messages
WHERE seq NOT IN (SELECT line_seq FROM message_pairs)

-- Each line that was paired on the live topics, as its newest pair.
SELECT * FROM message_pairs
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY line_seq DESC, order_seq DESC) = 1

SELECT * EXCLUDE (order_arrived_at, sku_num, province_id) FROM message_pairs

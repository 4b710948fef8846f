SELECT * EXCLUDE (seq, arrived_at, created, amount, dt, hour)
    REPLACE (left(consignee_tel, 4) || '*********' AS consignee_tel,
        amount::DOUBLE AS total_amount),
    dt AS create_date, hour AS create_hour
FROM current_orders

-- The newest usable version of each order.
SELECT * FROM order_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1

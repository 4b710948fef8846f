-- The newest version of each order line.
SELECT * FROM line_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1

-- Each device's earliest launch of each day.
SELECT * FROM launches
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, seq) = 1

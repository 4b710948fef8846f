WITH devices AS (SELECT min(dt) AS first_dt FROM launches GROUP BY mid)
SELECT dt, count(*) FILTER (first_dt = dt) AS new_devices, count(*) AS total_devices
FROM (SELECT DISTINCT dt FROM launches)
JOIN devices ON first_dt <= dt
GROUP BY dt

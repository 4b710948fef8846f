WITH devices AS (SELECT min(dt) AS first_dt, list(DISTINCT dt) AS active FROM launches GROUP BY mid)
SELECT dt, count(*) FILTER (first_dt = dt) AS new_devices,
    count(*) FILTER (dt IN active AND dt - 1 IN active) AS retained,
    count(*) FILTER (dt IN active AND dt - 1 NOT IN active AND first_dt < dt) AS returned,
    count(*) FILTER (dt NOT IN active AND dt - 1 IN active) AS lapsed
FROM (SELECT DISTINCT dt FROM launches)
JOIN devices ON first_dt <= dt
GROUP BY dt

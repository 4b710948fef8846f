SELECT dt, hour, count(*) AS launches, count(DISTINCT mid) AS devices,
    count(DISTINCT uid) AS accounts
FROM launches
GROUP BY dt, hour

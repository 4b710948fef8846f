SELECT d.dt, count(DISTINCT mid) FILTER (l.dt = d.dt) AS dau,
    count(DISTINCT mid) FILTER (l.dt > d.dt - 7) AS wau, count(DISTINCT mid) AS mau,
    dau / mau AS stickiness
FROM (SELECT DISTINCT dt FROM launches) d
JOIN launches l ON l.dt BETWEEN d.dt - 29 AND d.dt
GROUP BY d.dt

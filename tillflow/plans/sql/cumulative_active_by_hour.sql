WITH so_far AS (
    SELECT dt, h.hour, count(DISTINCT mid) FILTER (l.hour <= h.hour) AS devices
    FROM launches l
    JOIN day_hours h ON true
    GROUP BY dt, h.hour
)
SELECT t.dt, t.hour, t.devices AS devices_so_far, coalesce(y.devices, 0) AS yesterday_so_far,
    100 * (t.devices - y.devices) / nullif(y.devices, 0) AS change_pct
FROM so_far t
LEFT JOIN so_far y ON y.dt = t.dt - 1 AND y.hour = t.hour

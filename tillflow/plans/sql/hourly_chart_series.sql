SELECT d.id, d.dt, h.hour, coalesce(t.value, 0) AS today, coalesce(y.value, 0) AS yesterday
FROM (SELECT DISTINCT id, dt FROM hourly_metrics) d
JOIN day_hours h ON true
LEFT JOIN hourly_metrics t ON t.id = d.id AND t.dt = d.dt AND t.hour = h.hour
LEFT JOIN hourly_metrics y ON y.id = d.id AND y.dt = d.dt - 1 AND y.hour = h.hour

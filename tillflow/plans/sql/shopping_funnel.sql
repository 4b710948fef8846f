WITH viewers AS (
    SELECT dt, uid, min(ts) AS view_ts FROM app_events
    WHERE evid = 'clickItem' AND uid IS NOT NULL
    GROUP BY dt, uid
), carters AS (
    SELECT v.dt, v.uid, min(e.ts) AS cart_ts
    FROM viewers v
    LEFT JOIN app_events e
        ON e.uid = v.uid AND e.dt = v.dt AND e.evid = 'addCart' AND e.ts > view_ts
    GROUP BY v.dt, v.uid
)
SELECT c.dt, count(DISTINCT uid) AS viewed,
    count(DISTINCT uid) FILTER (cart_ts IS NOT NULL) AS carted,
    count(DISTINCT o.user_id) AS ordered, ordered / viewed AS conversion
FROM carters c
LEFT JOIN current_orders o ON o.user_id = c.uid AND o.dt = c.dt AND epoch_ms(o.created) > cart_ts
GROUP BY c.dt

WITH accounts AS (
    SELECT uid, min(window_end) AS flagged_ts, count(DISTINCT mid) AS devices
    FROM (SELECT mid, window_end, unnest(uids) AS uid FROM alert_windows)
    GROUP BY uid
)
SELECT uid, flagged_ts, devices, count(o.id) AS order_count,
    coalesce(sum(amount), 0)::DOUBLE AS order_amount
FROM accounts
LEFT JOIN current_orders o ON o.user_id = uid AND epoch_ms(o.created) >= flagged_ts
GROUP BY ALL

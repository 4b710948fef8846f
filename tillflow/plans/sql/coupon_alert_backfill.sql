SELECT mid || '_' || floor(window_end / 60000)::BIGINT AS alert_id, mid, uids, item_ids, events,
    window_end AS ts
FROM alert_windows
QUALIFY window_end = max(window_end) OVER (PARTITION BY alert_id)

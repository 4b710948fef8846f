WITH lengths AS (
    SELECT unnest([60, 300, 900]) AS window_seconds
), rules AS (
    SELECT window_seconds, unnest([2, 3, 4, 5]) AS min_accounts FROM lengths
), unviewed AS (
    SELECT window_seconds, mid, count(DISTINCT uid) AS accounts
    FROM (
        SELECT *, unnest(range(1, window_seconds // 5 + 1)) AS step
        FROM event_logs
        JOIN lengths ON true
        WHERE evid IN ('coupon', 'clickItem')
            AND mid IN (SELECT mid FROM event_logs GROUP BY mid HAVING count(DISTINCT uid) >= 2)
    )
    GROUP BY window_seconds, mid, floor(ts / 5000) + step
    HAVING bool_and(evid = 'coupon')
)
SELECT r.window_seconds, min_accounts, count(DISTINCT w.mid) AS flagged,
    count(DISTINCT w.mid) FILTER (abusive = 1) AS confirmed,
    count(DISTINCT w.mid) FILTER (abusive = 0) AS cleared,
    (SELECT count(*) FROM device_reviews WHERE abusive = 1) - confirmed AS missed
FROM rules r
LEFT JOIN unviewed w ON w.window_seconds = r.window_seconds AND accounts >= min_accounts
LEFT JOIN device_reviews v ON v.mid = w.mid
GROUP BY r.window_seconds, min_accounts

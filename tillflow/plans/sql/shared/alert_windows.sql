-- Every window in which the coupon rule fires, found by putting each event into all 60 of its own.
SELECT mid, (floor(ts / 5000)::BIGINT + step) * 5000 AS window_end,
    list_sort(list_distinct(list(if(evid = 'coupon', uid, NULL)))) AS uids,
    list_sort(list_distinct(list(if(evid = 'coupon', itemid, NULL)))) AS item_ids,
    list(evid ORDER BY ts, seq) AS events
FROM (SELECT *, unnest(range(1, 61)) AS step FROM app_events)
WHERE evid IS NOT NULL
    AND mid IN (SELECT mid FROM event_logs GROUP BY mid HAVING count(DISTINCT uid) >= 3)
GROUP BY mid, window_end
HAVING len(uids) >= 3 AND NOT bool_or(evid = 'clickItem')

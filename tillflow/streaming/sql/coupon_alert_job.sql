WITH actions AS (
    SELECT seq, arrived_at, record->>'mid' AS mid, record->>'uid' AS uid, record->>'evid' AS evid,
        record->>'itemid' AS itemid
    FROM json_messages
    WHERE topic = 'event'
), alerting AS (
    SELECT mid,
        list_sort(list_distinct(list(if(evid = 'coupon', uid, NULL)))) AS uids,
        list_sort(list_distinct(list(if(evid = 'coupon', itemid, NULL)))) AS item_ids,
        list(evid ORDER BY arrived_at, seq) AS events,
        (epoch_us(arrived_at) // 5000000 + step) * 5000 AS ts
    FROM (SELECT *, unnest(range(1, 61)) AS step FROM actions)
    WHERE evid IS NOT NULL
        AND mid IN (SELECT mid FROM actions GROUP BY mid HAVING count(DISTINCT uid) >= 3)
    GROUP BY mid, ts
    HAVING len(uids) >= 3 AND NOT bool_or(evid = 'clickItem')
)
SELECT mid || '_' || ts // 60000 AS alert_id, *
FROM alerting
QUALIFY ts = max(ts) OVER (PARTITION BY alert_id)

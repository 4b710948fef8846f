WITH counts AS (
    SELECT make_timestamp((epoch_us(arrived_at) // 300000000 + step) * 300000000) AS window_end,
        record->>'itemid' AS itemid, count(*) AS views
    FROM (SELECT *, unnest(range(1, 13)) AS step FROM json_messages)
    WHERE topic = 'event' AND (record->>'evid') = 'clickItem' AND (record->>'itemid') IS NOT NULL
    GROUP BY ALL
)
SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY views DESC, itemid))::INT AS place,
    itemid, views
FROM counts
QUALIFY place <= 5

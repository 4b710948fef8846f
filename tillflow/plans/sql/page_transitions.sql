SELECT pgid, npgid, count(*) AS moves, count(DISTINCT mid) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY pgid) AS share
FROM app_events
WHERE pgid IS NOT NULL AND npgid IS NOT NULL
GROUP BY pgid, npgid

WITH RECURSIVE links AS (
    SELECT DISTINCT mid, uid FROM launches WHERE uid IS NOT NULL
), reached(mid, hops, nearest_source) USING KEY (mid) AS (
    SELECT mid, 0, mid FROM device_reviews WHERE abusive = 1
    UNION ALL
    SELECT b.mid, min(r.hops) + 1, min(r.nearest_source)
    FROM reached r
    JOIN links a ON a.mid = r.mid
    JOIN links b ON b.uid = a.uid
    WHERE b.mid NOT IN (SELECT mid FROM recurring.reached)
    GROUP BY b.mid
)
SELECT * FROM reached

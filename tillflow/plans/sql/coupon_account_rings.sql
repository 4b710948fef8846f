WITH RECURSIVE reachable AS (
    SELECT mid, mid AS other FROM claim_links
    UNION
    SELECT r.mid, b.mid
    FROM reachable r
    JOIN claim_links a ON a.mid = r.other
    JOIN claim_links b ON b.uid = a.uid
), devices AS (
    SELECT mid, min(other) AS ring_id FROM reachable GROUP BY mid
), members AS (
    SELECT 'device' AS member_kind, mid AS member_id, ring_id FROM devices
    UNION
    SELECT 'account', uid, ring_id FROM claim_links JOIN devices USING (mid)
)
SELECT *, count(*) FILTER (member_kind = 'device') OVER (PARTITION BY ring_id) AS ring_devices,
    count(*) FILTER (member_kind = 'account') OVER (PARTITION BY ring_id) AS ring_accounts
FROM members

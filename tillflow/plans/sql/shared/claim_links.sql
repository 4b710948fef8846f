-- The devices and accounts that a coupon claim connects.
SELECT DISTINCT mid, uid FROM event_logs
WHERE evid = 'coupon' AND mid IS NOT NULL AND uid IS NOT NULL

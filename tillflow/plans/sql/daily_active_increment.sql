SELECT dt AS log_date, mid, uid, hour AS log_hour, ts
FROM first_launches
ANTI JOIN (
    SELECT dt, mid FROM launches WHERE arrived_at < TIMESTAMPTZ '2024-02-15 12:00:00+00'
) USING (dt, mid)

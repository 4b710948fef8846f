SELECT mid, epoch_ms(ts)::DATE AS dt, ts, uid, area, os, ch
FROM launch_messages
ANTI JOIN startup_logs USING (mid)
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, seq) = 1

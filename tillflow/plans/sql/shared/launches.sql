-- Each launch of a named device, once.
SELECT DISTINCT *, epoch_ms(ts)::DATE AS dt, strftime(epoch_ms(ts), '%H') AS hour
FROM startup_logs
WHERE mid IS NOT NULL

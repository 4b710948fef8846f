-- Each action in the app, once.
SELECT DISTINCT *, epoch_ms(ts)::DATE AS dt FROM event_logs

SELECT mid, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS windows,
    max(len(uids)) AS peak_accounts
FROM (
    SELECT *, window_end - 5000 * row_number() OVER (PARTITION BY mid ORDER BY window_end) AS run
    FROM alert_windows
)
GROUP BY mid, run

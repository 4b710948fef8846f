SELECT make_timestamp(epoch_us(arrived_at))::DATE AS dt, entry_type, source_db, source_table,
    change_type, count(*) AS deliveries, count(DISTINCT seq) AS entries,
    coalesce(sum(len(row_changes)) FILTER (delivery = 1), 0)::BIGINT AS changed_rows,
    coalesce(entry_type = 'ROWDATA' AND source_db = 'shop' AND (
        change_type = 'INSERT' AND source_table IN ('order_info', 'order_detail', 'user_info')
        OR change_type = 'UPDATE' AND source_table = 'user_info'
    ), false) AS routed
FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS delivery FROM change_entries)
GROUP BY ALL

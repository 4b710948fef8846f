-- One row per delivered row change of the shop's database. The image is the before-image of a
-- delete and otherwise the after-image, as a map of its non-null columns.
SELECT * EXCLUDE (cols), map_from_entries(list_filter(cols, lambda c, i:
    c.col_name IS NOT NULL AND c.col_value IS NOT NULL
    AND NOT list_contains(list_transform(cols[i + 1:], lambda later: later.col_name), c.col_name)
)) AS image
FROM (
    SELECT seq, arrived_at, source_table, change_type,
        generate_subscripts(row_changes, 1)::INT - 1 AS row_no,
        unnest(list_transform(row_changes, lambda r:
            coalesce(if(change_type = 'DELETE', r.before_cols, r.after_cols), []))) AS cols
    FROM change_entries
    WHERE entry_type = 'ROWDATA' AND source_db = 'shop'
        AND change_type IN ('INSERT', 'UPDATE', 'DELETE')
)

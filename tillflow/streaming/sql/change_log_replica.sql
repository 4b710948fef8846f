SELECT source_table, image['id'] AS id, seq AS last_seq,
    list_sort(list_transform(map_entries(image), lambda e: e.key || '=' || e.value)) AS fields
FROM changed_rows
WHERE source_table IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY seq DESC, row_no DESC) = 1
    AND change_type <> 'DELETE'

SELECT seq, row_no, if(source_table = 'order_info', 'new_order', source_table) AS topic,
    list_sort(list_transform(map_entries(image), lambda e: e.key || '=' || e.value)) AS fields,
    to_json(image)::VARCHAR AS payload
FROM changed_rows
WHERE source_table IN ('order_info', 'order_detail', 'user_info') AND change_type = 'INSERT'
    OR source_table = 'user_info' AND change_type = 'UPDATE'

-- uses: accepted_records
SELECT
    capture_id, page_num, pos AS task_pos,
    record ->> 'taskNo' AS task_no,
    record ->> 'title' AS task_title,
    len(json_extract(record, '$.orderVos[*]'))::INTEGER AS order_count,
    list_sort(json_keys(record)) AS task_keys,
    [k FOR k IN list_sort(json_keys(record)) IF json_type(record, '$."' || k || '"') = 'NULL']
        AS null_keys
FROM accepted_records
WHERE endpoint = 'tasks'

-- Current orders with their times parsed.
-- uses: upsert_order_states
SELECT
    *,
    if(len(create_time) = 19, try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), NULL) AS created_at,
    if(len(note_publish_time) = 19, try_strptime(note_publish_time, '%Y-%m-%d %H:%M:%S'), NULL)
        AS published_at,
    if(len(expect_publish_time) = 10, try_strptime(expect_publish_time, '%Y-%m-%d'), NULL) AS due_at
FROM upsert_order_states

-- uses: upsert_order_states
SELECT
    order_id, task_no, task_title, kol_id, kol_name, brand_id, total_price, note_publish_time,
    state, settlement_rule
FROM upsert_order_states
WHERE state = 4 AND settlement_rule = 1 AND contains(task_title, '探店')

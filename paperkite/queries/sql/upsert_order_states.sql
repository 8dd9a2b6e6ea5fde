-- uses: export_task_orders, landed_pages
SELECT
    order_id,
    o.* EXCLUDE (order_id, capture_id, page_num, task_pos, order_pos),
    min(fetched_at) OVER same_order AS first_seen,
    fetched_at AS last_seen,
    count(DISTINCT capture_id) OVER same_order AS captures
FROM export_task_orders o JOIN landed_pages USING (capture_id, page_num)
WHERE order_id IS NOT NULL
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY (fetched_at, capture_id, page_num, task_pos, order_pos) DESC
) = 1

-- uses: landed_pages, expected_pages, export_task_orders
SELECT
    endpoint, capture_id, pages_landed, repeated_rows, bound, status, fatal_page,
    if(fatal_page IS NULL, records, 0) AS records,
    if(endpoint = 'tasks', coalesce(order_rows, 0), 0) AS order_rows
FROM (
    SELECT endpoint, capture_id, count(*) AS pages_landed, sum(copies - 1)::BIGINT AS repeated_rows
    FROM landed_pages
    GROUP BY 1, 2
)
JOIN (
    SELECT
        endpoint, capture_id, bound, fatal_page,
        CASE WHEN fatal_page IS NOT NULL THEN 'rejected' WHEN bool_and(good) THEN 'complete'
             ELSE 'partial'
        END AS status,
        sum(len(items)) FILTER (good)::BIGINT AS records
    FROM expected_pages
    GROUP BY 1, 2, 3, 4
) USING (endpoint, capture_id)
LEFT JOIN (
    SELECT capture_id, count(*) AS order_rows FROM export_task_orders GROUP BY 1
) USING (capture_id)

-- uses: capture_audit, resume_capture_plan
SELECT
    capture_id,
    CASE WHEN status = 'complete' THEN 'released'
         WHEN capture_id IN (
             SELECT capture_id FROM resume_capture_plan
             WHERE endpoint = 'tasks' AND reason != 'missing'
         ) THEN 'failed'
         ELSE 'waiting'
    END AS status,
    bound,
    pages_landed AS pages_arrived,
    order_rows AS orders_released
FROM capture_audit
WHERE endpoint = 'tasks'

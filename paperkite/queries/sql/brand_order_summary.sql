-- uses: timed_orders
SELECT
    brand_id,
    strftime(created_at, '%Y-%m') AS month,
    count(*) AS order_count,
    count(*) FILTER (NOT live) AS cancelled,
    count(DISTINCT kol_id) FILTER (live) AS creators,
    round(coalesce(sum(total_price) FILTER (live), 0), 2) AS spend,
    count(*) FILTER (live AND delay > 0) AS late_orders,
    avg(delay) FILTER (live) AS mean_delay_days
FROM (
    SELECT *, state IS DISTINCT FROM 5 AS live, published_at::DATE - due_at::DATE AS delay
    FROM timed_orders
)
WHERE brand_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2

-- uses: build_invitations, timed_orders
SELECT
    campaign_id,
    count(DISTINCT i.kol_id) AS invited,
    count(DISTINCT o.kol_id) AS ordered,
    count(DISTINCT o.kol_id) FILTER (state IN (3, 4)) AS published,
    ordered / invited AS order_rate
FROM build_invitations i
LEFT JOIN (FROM timed_orders WHERE created_at IS NOT NULL) o
    ON o.kol_id = i.kol_id
    AND o.brand_id = i.cooperate_brand_id
    AND coalesce(created_at::DATE >= expected_publish_time_start, true)
    AND coalesce(created_at::DATE <= expected_publish_time_end, true)
GROUP BY campaign_id

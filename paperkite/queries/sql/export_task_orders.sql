-- uses: accepted_records
SELECT
    capture_id, page_num, pos AS task_pos, order_pos,
    record ->> 'taskNo' AS task_no,
    record ->> 'title' AS task_title,
    record ->> 'reportBrandUserName' AS report_brand_user_name,
    record ->> 'expectPublishTime' AS expect_publish_time,
    item ->> 'orderId' AS order_id,
    (item ->> 'totalPrice')::DOUBLE AS total_price,
    (item ->> 'contentPrice')::DOUBLE AS content_price,
    item ->> 'createTime' AS create_time,
    item ->> 'notePublishTime' AS note_publish_time,
    (item ->> 'orderStatus')::INTEGER AS order_status,
    (item ->> 'state')::INTEGER AS state,
    (item ->> 'contentType')::INTEGER AS content_type,
    (item ->> 'settlementRule')::INTEGER AS settlement_rule,
    (item ->> 'needAdsAudit')::BOOLEAN AS need_ads_audit,
    item ->> 'kolId' AS kol_id,
    item ->> 'kolName' AS kol_name,
    item ->> 'brandId' AS brand_id,
    item ->> 'brandName' AS brand_name
FROM (
    SELECT
        *,
        generate_subscripts(json_extract(record, '$.orderVos[*]'), 1)::INTEGER AS order_pos,
        unnest(json_extract(record, '$.orderVos[*]')) AS item
    FROM accepted_records
    WHERE endpoint = 'tasks'
)

-- uses: timed_orders, creator_price_history
SELECT
    order_id, kol_id, created_at, content_type, content_price,
    version AS price_version,
    if(content_type = 1, picture_price, video_price) AS list_price,
    if(list_price > 0, content_price / list_price, NULL) AS price_ratio
FROM timed_orders
LEFT JOIN creator_price_history
    ON user_id = kol_id AND valid_from <= created_at AND (valid_to > created_at OR valid_to IS NULL)
WHERE content_type IN (1, 2) AND created_at IS NOT NULL

-- uses: parse_note_pages, upsert_creator_master
SELECT
    user_id AS kol_id,
    row_number() OVER (ORDER BY likes DESC, user_id) AS position,
    name,
    notes,
    likes,
    '萤舟小铺' AS cooperate_brand_name,
    '000000b00000000000000001' AS cooperate_brand_id,
    '秋日礼盒' AS product_name,
    2 AS invite_type,
    DATE '2025-09-15' AS expected_publish_time_start,
    DATE '2025-10-31' AS expected_publish_time_end,
    '新品体验邀约' AS invite_content,
    2 AS contact_type,
    'desk@example.test' AS contact_info,
    contact_info AS contact_info_ciphertext,
    0 AS kol_type,
    cooperate_brand_id AS brand_user_id
FROM (
    SELECT author_id AS user_id, count(*) AS notes, coalesce(sum(likes), 0)::BIGINT AS likes
    FROM (
        FROM parse_note_pages
        WHERE note_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
    )
    WHERE regexp_matches(description, '适合新手|细节很用心|A&B')
        AND published_ms >= epoch_ms(TIMESTAMP '2025-08-21 16:00:00')
    GROUP BY author_id
)
JOIN upsert_creator_master USING (user_id)
WHERE picture_price <= 1500 AND video_price <= 1500

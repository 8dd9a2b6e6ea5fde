-- uses: upsert_creator_master
SELECT
    user_id,
    row_number() OVER (ORDER BY click_mid_num DESC NULLS LAST, user_id) AS position,
    name, location, gender, picture_price, video_price, fans_num, click_mid_num
FROM (
    SELECT *, list_concat([name], personal_tags, content_tags, feature_tags) AS texts
    FROM upsert_creator_master
)
WHERE picture_price <= 1500 AND video_price <= 1500
    AND list_bool_or([contains(t, '探店') FOR t IN texts])
    AND list_bool_or([contains(t, 'cos') FOR t IN texts])

-- uses: upsert_creator_master
SELECT
    content_tag,
    row_number() OVER (PARTITION BY content_tag ORDER BY click_mid_num DESC, user_id)::INTEGER
        AS position,
    user_id, name, click_mid_num, fans_num, picture_price
FROM (SELECT *, unnest(list_distinct(content_tags)) AS content_tag FROM upsert_creator_master)
WHERE click_mid_num IS NOT NULL
QUALIFY position <= 20

-- Every creator object in accepted searches and in single lookups, as catalogue columns.
-- uses: accepted_records
WITH records AS (
    SELECT 'search' AS source, capture_id AS origin_id, page_num, pos, fetched_at, record
    FROM accepted_records
    WHERE endpoint = 'search'
    UNION ALL
    SELECT
        'detail', detail_id, 0, 0, fetched_at,
        CASE WHEN json_valid(body) THEN json_extract(body, '$.data') END
    FROM creator_details
), fields AS (
    SELECT
        * EXCLUDE record,
        if(json_exists(record, 'userId'), record ->> 'userId', '') AS user_id,
        if(json_exists(record, 'name'), record ->> 'name', '') AS name,
        if(json_exists(record, 'redId'), record ->> 'redId', '') AS red_id,
        if(json_exists(record, 'location'), record ->> 'location', '') AS location,
        coalesce(json_extract(record, 'personalTags'), '[]')::VARCHAR[] AS personal_tags,
        (record ->> 'picturePrice')::DOUBLE AS picture_price,
        (record ->> 'videoPrice')::DOUBLE AS video_price,
        (record ->> 'businessNoteCount')::BIGINT AS business_note_count,
        coalesce(json_extract(record, 'contentTags'), '[]')::VARCHAR[] AS content_tags,
        coalesce(json_extract(record, 'featureTags'), '[]')::VARCHAR[] AS feature_tags,
        record ->> 'gender' AS gender,
        if(json_exists(record, 'tradeType'), record ->> 'tradeType', '') AS trade_type,
        (record ->> 'fansNum')::BIGINT AS fans_num,
        (record ->> 'clickMidNum')::BIGINT AS click_mid_num,
        (record ->> 'videoClickMidNum')::BIGINT AS video_click_mid_num
    FROM records
    WHERE json_type(record) = 'OBJECT'
)
SELECT
    if(user_id != '', 'https://market.example.test/solar/pre-trade/blogger-detail/' || user_id, '')
        AS market_home_url,
    if(user_id != '', 'https://www.example.test/user/profile/' || user_id, '') AS site_home_url,
    *
FROM fields

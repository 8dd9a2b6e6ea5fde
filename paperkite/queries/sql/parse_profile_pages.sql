-- uses: scanned_pages
WITH readable AS (
    SELECT
        fetch_id,
        state ->> '$.user.userPageData.basicInfo.nickname' AS nickname,
        state ->> '$.user.userPageData.basicInfo.redId' AS red_id,
        list_append([
            (i ->> 'count') FOR i IN json_extract(state, '$.user.userPageData.interactions[*]')
            IF (i ->> 'type') = 'fans'
        ], '0')[1] AS fans_by_type,
        list_prepend('N/A', [
            (i ->> 'count') FOR i IN json_extract(state, '$.user.userPageData.interactions[*]')
            IF (i ->> 'name') = '粉丝'
        ])[-1] AS fans_by_name,
        len(json_extract(state, '$.user.notes[0][*]'))::INTEGER AS feed_size
    FROM scanned_pages
    WHERE fetch_status = 'ok' AND json_type(state, '$.user.userPageData') = 'OBJECT'
)
SELECT
    fetch_id, url, fetched_at,
    nullif(regexp_extract(url, 'user/profile/([a-z0-9]{24})', 1), '') AS user_id,
    CASE WHEN fetch_status != 'ok' THEN 'not_fetched' WHEN feed_size IS NULL THEN 'broken' ELSE 'ok'
    END AS status,
    nickname, red_id, fans_by_type, fans_by_name, feed_size
FROM web_captures LEFT JOIN readable USING (fetch_id)
WHERE contains(url, 'user/profile/')

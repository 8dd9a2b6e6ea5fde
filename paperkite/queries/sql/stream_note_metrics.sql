-- uses: parse_note_pages
SELECT
    v.*, fetched_at AS good_at, title, likes, collects, comments
FROM (
    SELECT
        url,
        count(*) AS visits,
        last(status ORDER BY fetched_at, fetch_id) AS last_status,
        last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (status = 'ok') AS good_fetch_id
    FROM parse_note_pages
    GROUP BY url
) v
LEFT JOIN parse_note_pages ON fetch_id = good_fetch_id

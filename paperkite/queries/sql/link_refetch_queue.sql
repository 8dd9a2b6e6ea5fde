-- uses: read_link_lists
SELECT
    url,
    if(statuses IS NULL, 'never_fetched', 'last_failed') AS reason,
    listings,
    first_line_id,
    coalesce(list_position(statuses, 'ok') - 1, len(statuses), 0) AS failures,
    last_tried_at
FROM (
    SELECT url, count(*) AS listings, min(line_id) AS first_line_id
    FROM read_link_lists
    WHERE list_kind IN ('note', 'profile')
    GROUP BY url
)
LEFT JOIN (
    SELECT
        url,
        list(fetch_status ORDER BY fetched_at DESC, fetch_id DESC) AS statuses,
        max(fetched_at) AS last_tried_at
    FROM web_captures
    GROUP BY url
) USING (url)
WHERE statuses[1] IS DISTINCT FROM 'ok'

-- uses: read_link_lists, creator_records
SELECT
    line_id, campaign_id, url, last_segment AS lookup_id,
    CASE WHEN detail_id IS NULL THEN 'missing' WHEN origin_id IS NULL THEN 'unusable' ELSE 'ok'
    END AS status,
    c.* EXCLUDE (source, origin_id, page_num, pos, fetched_at)
FROM read_link_lists
LEFT JOIN (
    SELECT user_id AS last_segment, last(detail_id ORDER BY fetched_at, detail_id) AS detail_id
    FROM creator_details
    GROUP BY 1
) USING (last_segment)
LEFT JOIN creator_records c ON source = 'detail' AND origin_id = detail_id
WHERE list_kind = 'lookup'

-- uses: read_link_lists, parse_profile_pages, recent_notes_audit
SELECT
    campaign_id,
    url AS profile_url,
    CASE WHEN status IS DISTINCT FROM 'ok' THEN 'no_profile'
         WHEN bool_or(has_keyword) THEN 'posted_campaign'
         WHEN bool_or(accessible) THEN 'posted_other'
         WHEN bool_or(NOT accessible) THEN 'unknown'
         ELSE 'not_posted'
    END AS verdict,
    count(*) FILTER (accessible) AS recent_notes,
    count(*) FILTER (has_keyword) AS campaign_notes,
    count(*) FILTER (NOT accessible) AS inaccessible_notes
FROM (
    SELECT campaign_id, url, min(line_id) AS line_id
    FROM read_link_lists
    WHERE list_kind = 'profile'
    GROUP BY 1, 2
)
LEFT JOIN (
    SELECT url, last(status ORDER BY fetched_at, fetch_id) AS status
    FROM parse_profile_pages
    GROUP BY url
) USING (url)
LEFT JOIN recent_notes_audit USING (line_id, campaign_id)
GROUP BY campaign_id, url, status

-- uses: ranked_posts, parse_note_pages
WITH visits AS (
    SELECT
        *,
        bool_or(status = 'ok') OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC)
            AS seen_since
    FROM parse_note_pages
    WHERE status IN ('ok', 'inaccessible')
)
SELECT
    submission_id, campaign_id, nickname, url, amount,
    max(fetched_at) FILTER (status = 'ok') AS last_ok_at,
    min(fetched_at) FILTER (NOT seen_since) AS down_since
FROM ranked_posts JOIN visits USING (url)
WHERE amount > 0
GROUP BY 1, 2, 3, 4, 5
HAVING down_since IS NOT NULL

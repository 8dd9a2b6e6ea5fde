-- uses: parse_note_pages
SELECT *, likes_gained / nullif(hours, 0) AS likes_per_hour
FROM (
    SELECT
        fetch_id,
        note_id,
        lag(fetch_id) OVER visits AS previous_fetch_id,
        fetched_at,
        likes,
        likes - lag(likes) OVER visits AS likes_gained,
        epoch(fetched_at - lag(fetched_at) OVER visits) / 3600 AS hours
    FROM parse_note_pages
    WHERE note_id IS NOT NULL AND likes IS NOT NULL
    WINDOW visits AS (PARTITION BY note_id ORDER BY fetched_at, fetch_id)
)
WHERE previous_fetch_id IS NOT NULL

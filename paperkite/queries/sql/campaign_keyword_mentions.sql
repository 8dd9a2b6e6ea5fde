-- uses: parse_note_pages
SELECT
    campaign_id,
    count(note_id) AS notes,
    count(DISTINCT author_id) AS authors,
    coalesce(sum(likes), 0)::BIGINT AS likes
FROM (
    SELECT DISTINCT campaign_id, note_id, author_id, likes
    FROM (SELECT campaign_id, unnest(split(coalesce(keywords, ''), ' ')) AS word FROM campaigns)
    LEFT JOIN (
        FROM parse_note_pages
        WHERE note_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
    ) ON contains(description, nullif(word, ''))
)
GROUP BY campaign_id

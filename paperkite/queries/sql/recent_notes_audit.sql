-- uses: read_link_lists, scanned_pages, parse_profile_pages, profile_feed_items
WITH latest AS (
    FROM scanned_pages WHERE is_latest
), items AS (
    SELECT
        line_id, feed_pos, campaign_id, l.url AS profile_url, note_url, nickname, fans_by_type,
        [
            n.title_tag.content, n.keywords_tag.content, n.description_tag.content,
            n.like_tag.content, n.collect_tag.content, n.comment_tag.content
        ] AS texts,
        (n.state ->> ('$.note.noteDetailMap."' || note_id || '".note.time'))::BIGINT AS millis,
        coalesce(n.fetch_status = 'ok' AND list_count(texts) = 6 AND millis IS NOT NULL, false)
            AS accessible
    FROM read_link_lists l
    JOIN latest p ON p.url = l.url
    JOIN parse_profile_pages s ON s.fetch_id = p.fetch_id
    JOIN profile_feed_items i ON i.fetch_id = p.fetch_id
    LEFT JOIN latest n ON n.url = note_url
    WHERE list_kind = 'profile' AND NOT pinned
), counted AS (
    SELECT *, count_if(accessible) OVER (PARTITION BY line_id ORDER BY feed_pos) AS seen FROM items
)
SELECT
    line_id, feed_pos, campaign_id, profile_url, note_url, accessible,
    if(accessible, nickname, '无法访问') AS nickname,
    if(accessible, fans_by_type, '') AS fans_text,
    if(accessible, texts[1], '') AS title,
    if(accessible, texts[2], '') AS keywords,
    if(accessible, texts[3], '') AS description,
    if(accessible, texts[4], '0') AS like_text,
    if(accessible, texts[5], '0') AS collect_text,
    if(accessible, texts[6], '0') AS comment_text,
    accessible AND coalesce(
        list_bool_or([contains(texts[3], w) FOR w IN split(c.keywords, ' ') IF w != '']), false
    ) AS has_keyword
FROM counted LEFT JOIN campaigns c USING (campaign_id)
QUALIFY (feed_pos >= min(feed_pos) FILTER (
    accessible AND (seen = 5 OR millis < epoch_ms(TIMESTAMP '2025-08-22' - INTERVAL 8 HOUR))
) OVER (PARTITION BY line_id)) IS NOT TRUE

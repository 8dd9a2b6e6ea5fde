-- uses: scanned_pages, parse_profile_pages
SELECT
    fetch_id, feed_pos, user_id,
    item ->> 'id' AS note_id,
    'https://www.example.test/explore/' || note_id || '?xsec_token=' || (item ->> 'xsecToken')
        AS note_url,
    coalesce(list_contains(pinned_ids, note_id), false) AS pinned
FROM (
    SELECT
        fetch_id,
        user_id,
        generate_subscripts(json_extract(state, '$.user.notes[0][*]'), 1)::INTEGER AS feed_pos,
        unnest(json_extract(state, '$.user.notes[0][*]')) AS item,
        [
            split_part(rtrim(regexp_extract(card, '<a [^>]*href="([^"?]*)', 1), '/'), '/', -1)
            FOR card IN split(markup, '<section class="note-item')[2:]
            IF contains(split_part(card, '</section>', 1), '<div class="top-wrapper">置顶</div>')
        ] AS pinned_ids
    FROM parse_profile_pages JOIN scanned_pages USING (fetch_id)
    WHERE status = 'ok'
)

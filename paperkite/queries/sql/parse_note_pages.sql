-- uses: scanned_pages
WITH readable AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(t, '\d+\+?') THEN try_cast(rtrim(t, '+') AS BIGINT)
                 WHEN regexp_full_match(t, '\d+(\.\d{1,4})?万\+?')
                     THEN try_cast(try_cast(rtrim(t, '万+') AS DECIMAL(28, 4)) * 10000 AS BIGINT)
            END
            FOR t IN [like_tag.content, collect_tag.content, comment_tag.content]
        ] AS counts,
        list_min([
            k FOR k IN json_keys(state, '$.note.noteDetailMap')
            IF (state ->> ('$.note.noteDetailMap."' || k || '".note.time')) IS NOT NULL
        ]) AS note_id
    FROM scanned_pages
    WHERE note_status = 'ok'
)
SELECT
    fetch_id, p.url, p.fetched_at, p.note_status AS status,
    r.title_tag.content AS title,
    r.keywords_tag.content AS keywords,
    r.description_tag.content AS description,
    counts[1] AS likes, counts[2] AS collects, counts[3] AS comments,
    nullif(regexp_extract(r.author_url, 'user/profile/([a-z0-9]{24})', 1), '') AS author_id,
    note_id,
    (r.state ->> ('$.note.noteDetailMap."' || note_id || '".note.time'))::BIGINT AS published_ms
FROM scanned_pages p LEFT JOIN readable r USING (fetch_id)
WHERE NOT contains(p.url, 'user/profile/')

-- The meta tags, author link and state of every capture. Expects quoted attributes and only the
-- common entities; stranger pages are tested against an HTML parser instead.
WITH stripped AS (
    SELECT
        * EXCLUDE html,
        regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g') AS markup,
        regexp_replace(regexp_extract_all(
            regexp_extract(html, '(?is)<body.*'), '(?is)<script[^>]*>(.*?)</script>', 1
        )[2], '^window\.__INITIAL_STATE__=', '') AS script
    FROM web_captures
), scanned AS (
    SELECT
        *,
        [{
            name: regexp_extract(tag, '(?i)\sname=["'']([^"'']*)', 1),
            content: list_reduce(
                ['&lt;<', '&gt;>', '&quot;"', '&#x27;''', '&#39;''', '&amp;&'],
                lambda content, entity: replace(content, entity[:-2], entity[-1]),
                nullif(regexp_extract(tag, '(?i)\scontent=("[^"]*"|''[^'']*'')', 1), '')[2:-2]
            )
        } FOR tag IN regexp_extract_all(markup, '(?i)<meta\s(?:"[^"]*"|''[^'']*''|[^>])*>')]
            AS metas,
        array_to_string([
            if(token = 'undefined', 'null', token)
            FOR token IN regexp_extract_all(script, '(?s)"(?:[^"\\]|\\.)*"|undefined|.')
        ], '') AS state_text,
        regexp_extract(markup, '<a [^>]*class="(?:[^"]* )?name(?: [^"]*)?"[^>]*>') AS author_tag
    FROM stripped
)
SELECT
    fetch_id, url, fetched_at, fetch_status, markup,
    row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_latest,
    [m FOR m IN metas IF m.name = 'og:title'][1] AS title_tag,
    [m FOR m IN metas IF m.name = 'keywords'][1] AS keywords_tag,
    [m FOR m IN metas IF m.name = 'description'][1] AS description_tag,
    [m FOR m IN metas IF m.name = 'og:note_like'][1] AS like_tag,
    [m FOR m IN metas IF m.name = 'og:note_collect'][1] AS collect_tag,
    [m FOR m IN metas IF m.name = 'og:note_comment'][1] AS comment_tag,
    CASE WHEN fetch_status = 'timeout' THEN 'timeout'
         WHEN fetch_status != 'ok' THEN 'failed'
         WHEN title_tag IS NULL THEN 'inaccessible'
         WHEN like_tag IS NULL OR collect_tag IS NULL OR comment_tag IS NULL THEN 'failed'
         ELSE 'ok'
    END AS note_status,
    'https://www.example.test'
        || replace(regexp_extract_all(author_tag, 'href="([^"]*)"', 1)[1], '&amp;', '&')
        AS author_url,
    CASE WHEN json_valid(state_text) THEN state_text::JSON END AS state
FROM scanned

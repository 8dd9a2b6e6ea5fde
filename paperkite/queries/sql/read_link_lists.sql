SELECT
    line_id, campaign_id, list_kind,
    row_number() OVER (PARTITION BY campaign_id, list_kind ORDER BY line_id) AS position,
    url,
    split_part(rtrim(split_part(url, '?', 1), '/'), '/', -1) AS last_segment,
    nullif(regexp_extract(url, 'user/profile/([a-z0-9]{24})', 1), '') AS profile_id
FROM (SELECT *, regexp_extract(line_text, 'https?://[^\s\v\x85\pZ]+') AS url FROM link_lines)
WHERE url != ''

-- uses: ranked_posts
WITH submitted AS (
    SELECT campaign_id, rtrim(regexp_replace(url, '[?#].*', ''), '/') AS link, max(like_number) AS n
    FROM ranked_posts
    WHERE url IS NOT NULL
    GROUP BY 1, 2
), tracked AS (
    SELECT DISTINCT
        campaign_id,
        rtrim(regexp_extract(post_link, 'https?://[^?#\s\v\x85\pZ]+'), '/') AS link,
        true AS listed
    FROM published_posts
    WHERE link != ''
)
SELECT
    campaign_id,
    count(n) FILTER (listed) AS matched_links,
    count(n) - matched_links AS untracked_links,
    count(listed) - matched_links AS unclaimed_links,
    count(*) FILTER (listed IS NULL AND n >= 1000) AS untracked_viral,
    matched_links / nullif(count(n), 0) AS coverage
FROM submitted FULL JOIN tracked USING (campaign_id, link)
GROUP BY campaign_id

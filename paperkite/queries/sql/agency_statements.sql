-- uses: ranked_posts
WITH listings AS (
    SELECT DISTINCT *
    FROM (
        SELECT regexp_replace(COLUMNS(*), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        FROM agency_roster
    )
    WHERE nickname != '' AND agency != ''
)
SELECT
    coalesce(agency, '') AS agency,
    campaign_id,
    count(DISTINCT nickname) AS creators,
    count(*) AS posts,
    count(*) FILTER (like_number >= 1000) AS viral_posts,
    sum(base_reward)::BIGINT AS base_total,
    sum(amount_of_reward)::BIGINT AS bonus_total
FROM ranked_posts LEFT JOIN listings USING (nickname)
GROUP BY 1, 2

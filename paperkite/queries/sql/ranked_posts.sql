-- The submissions with a link, ranked and rewarded.
-- uses: read_submissions
SELECT
    *,
    CASE WHEN post_rank > 1 THEN 0 WHEN fans >= 5 THEN 200 WHEN fans >= 1 THEN 100
         WHEN fans >= 0.5 THEN 50 WHEN fans >= 0.1 THEN 30 WHEN fans >= 0 THEN 20 ELSE 0
    END::BIGINT AS agency_rate,
    CASE WHEN post_rank > 1 THEN 0 WHEN fans >= 5 THEN 100 WHEN fans >= 1 THEN 50
         WHEN fans >= 0.5 THEN 30 WHEN fans >= 0.1 THEN 20 WHEN fans >= 0 THEN 10 ELSE 0
    END::BIGINT AS outside_rate,
    if(is_mcn = 1, agency_rate, outside_rate) AS base_reward,
    CASE WHEN like_number >= 10000 THEN 300 WHEN like_number >= 1000 THEN 50 ELSE 0
    END::BIGINT AS amount_of_reward,
    base_reward + amount_of_reward AS amount
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY campaign_id, nickname ORDER BY like_number DESC, submission_id
        ) AS post_rank,
        coalesce(nickname IN (
            SELECT regexp_replace(r.nickname, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            FROM agency_roster r
            WHERE agency = '雾桥纸鸢'
        ), false)::INTEGER AS is_mcn
    FROM read_submissions
    WHERE linked
)

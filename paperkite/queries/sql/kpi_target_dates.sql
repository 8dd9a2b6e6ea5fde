-- uses: ranked_posts
WITH tested AS (
    SELECT
        campaign_id, submission_id, submitted_at,
        unnest(['likes_10000', 'likes_1000', 'likes_100', 'posts']) AS metric,
        unnest([8, 20, 80, 400]::BIGINT[]) AS target,
        unnest([
            like_number >= 10000,
            like_number BETWEEN 1000 AND 9999,
            like_number BETWEEN 100 AND 999,
            true
        ]) AS counts
    FROM ranked_posts
    WHERE submitted_at IS NOT NULL
)
SELECT
    campaign_id, metric, target,
    count(*) FILTER (counts) AS actual,
    (list(submission_id ORDER BY submitted_at, submission_id) FILTER (counts))[target]
        AS submission_id,
    (list(submitted_at ORDER BY submitted_at) FILTER (counts))[target] AS reached_at,
    (reached_at::DATE - min(submitted_at)::DATE)::INTEGER AS days_taken
FROM tested
GROUP BY 1, 2, 3

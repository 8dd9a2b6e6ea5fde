-- uses: ranked_posts
SELECT
    campaign_id,
    submitted_at::DATE AS day,
    count(*) AS posts,
    count(*) FILTER (like_number >= 10000) AS likes_10000,
    count(*) FILTER (like_number BETWEEN 1000 AND 9999) AS likes_1000,
    count(*) FILTER (like_number BETWEEN 100 AND 999) AS likes_100
FROM ranked_posts
WHERE submitted_at IS NOT NULL
GROUP BY 1, 2

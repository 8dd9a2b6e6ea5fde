SELECT *, actual >= target AS met
FROM (
    SELECT
        campaign_id,
        unnest(['likes_10000', 'likes_1000', 'likes_100', 'posts']) AS metric,
        unnest([8, 20, 80, 400]::BIGINT[]) AS target,
        unnest([
            count(*) FILTER (likes >= 10000),
            count(*) FILTER (likes >= 1000 AND likes < 10000),
            count(*) FILTER (likes >= 100 AND likes < 1000),
            count(*)
        ]) AS actual
    FROM published_posts
    GROUP BY campaign_id
)

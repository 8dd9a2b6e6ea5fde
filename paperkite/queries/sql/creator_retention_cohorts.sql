-- uses: ranked_posts
WITH counts AS (
    SELECT
        strftime(first_time, '%Y-%m') AS cohort,
        date_diff('month', first_time, submitted_at)::INTEGER AS months_since,
        count(DISTINCT nickname) AS creators,
        count(*) AS posts
    FROM (
        SELECT *, min(submitted_at) OVER (PARTITION BY nickname) AS first_time
        FROM ranked_posts
        WHERE nickname != '' AND submitted_at IS NOT NULL
    )
    GROUP BY 1, 2
)
SELECT *, creators / first(creators) OVER (PARTITION BY cohort ORDER BY months_since) AS retention
FROM counts

-- uses: ranked_posts
SELECT
    link AS url,
    count(*) AS claims,
    count(DISTINCT nickname) AS nicknames,
    count(DISTINCT campaign_id) AS campaigns,
    min(submission_id) AS first_submission_id,
    min(nickname) FILTER (claim = 1) AS first_nickname,
    sum(amount_of_reward) FILTER (claim > 1)::BIGINT AS repeat_bonus
FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY submission_id) AS claim
    FROM (SELECT *, rtrim(regexp_replace(url, '[?#].*', ''), '/') AS link FROM ranked_posts)
    WHERE link IS NOT NULL
)
GROUP BY link
HAVING claims >= 2

-- uses: ranked_posts
WITH pairs AS (
    SELECT *, unnest((SELECT list(DISTINCT card) FROM rate_cards)) AS card FROM ranked_posts
), priced AS (
    SELECT
        campaign_id,
        card,
        coalesce((
            SELECT arg_max(reward, threshold) FROM rate_cards r
            WHERE r.card = p.card AND basis = 'fans' AND threshold <= fans AND post_rank = 1
        ), 0) AS base,
        coalesce((
            SELECT arg_max(reward, threshold) FROM rate_cards r
            WHERE r.card = p.card AND basis = 'likes' AND threshold <= like_number
        ), 0) AS bonus
    FROM pairs p
)
SELECT
    campaign_id, card, sum(base)::BIGINT AS base_total, sum(bonus)::BIGINT AS bonus_total,
    count(*) FILTER (base + bonus > 0) AS paid_posts
FROM priced
GROUP BY ALL

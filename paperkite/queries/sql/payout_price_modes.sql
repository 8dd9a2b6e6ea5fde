-- uses: ranked_posts
SELECT
    campaign_id, scenario, count(*) AS posts, sum(flag)::BIGINT AS agency_posts,
    sum(base)::BIGINT AS base_total, sum(amount_of_reward)::BIGINT AS bonus_total
FROM (
    SELECT
        campaign_id,
        amount_of_reward,
        unnest(['both', 'internal', 'external', 'no_roster', 'empty_roster']) AS scenario,
        unnest([is_mcn, is_mcn, is_mcn, 1, 0]) AS flag,
        unnest([base_reward, agency_rate, outside_rate, agency_rate, outside_rate]) AS base
    FROM ranked_posts
)
GROUP BY ALL

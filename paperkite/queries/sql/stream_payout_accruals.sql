-- uses: ranked_posts
SELECT
    campaign_id,
    nickname,
    count(*) AS posts,
    arg_min(submission_id, post_rank) AS best_submission_id,
    max(like_number) AS best_likes,
    sum(base_reward)::BIGINT AS base_reward,
    sum(amount_of_reward)::BIGINT AS bonus_total
FROM ranked_posts
GROUP BY 1, 2

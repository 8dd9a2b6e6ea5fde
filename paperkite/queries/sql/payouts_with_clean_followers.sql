-- uses: ranked_posts, normalize_follower_counts
SELECT
    submission_id, campaign_id, nickname, raw_value AS raw_fans, wan, is_mcn, base_reward,
    CASE
        WHEN wan >= 5 THEN if(is_mcn = 1, 200, 100)
        WHEN wan >= 1 THEN if(is_mcn = 1, 100, 50)
        WHEN wan >= 0.5 THEN if(is_mcn = 1, 50, 30)
        WHEN wan >= 0.1 THEN if(is_mcn = 1, 30, 20)
        WHEN wan >= 0 THEN if(is_mcn = 1, 20, 10)
        ELSE 0
    END::BIGINT AS clean_reward,
    clean_reward - base_reward AS difference,
    issues != '' AS needs_review
FROM ranked_posts JOIN normalize_follower_counts USING (submission_id, campaign_id)
WHERE post_rank = 1 AND difference != 0

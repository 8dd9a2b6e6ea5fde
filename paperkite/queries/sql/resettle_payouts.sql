-- uses: ranked_posts
WITH earlier AS (
    SELECT
        submission_id,
        amount_of_reward + CASE
            WHEN row_number() OVER (PARTITION BY campaign_id, nickname ORDER BY post_rank) > 1
                THEN 0
            WHEN fans >= 5 THEN if(is_mcn = 1, 200, 100)
            WHEN fans >= 1 THEN if(is_mcn = 1, 100, 50)
            WHEN fans >= 0.5 THEN if(is_mcn = 1, 50, 30)
            WHEN fans >= 0.1 THEN if(is_mcn = 1, 30, 20)
            WHEN fans >= 0 THEN if(is_mcn = 1, 20, 10)
            ELSE 0
        END AS paid
    FROM ranked_posts
    WHERE submitted_at < TIMESTAMP '2025-10-01'
)
SELECT
    submission_id, campaign_id, nickname,
    coalesce(paid, 0) AS paid_before,
    amount AS due_now,
    amount - paid_before AS adjustment,
    if(paid IS NULL, 'new', 'outranked') AS reason
FROM ranked_posts LEFT JOIN earlier USING (submission_id)
WHERE adjustment != 0

-- uses: ranked_posts, current_payees
SELECT
    submission_id, registration_id, campaign_id, submitter, submission_time, nickname, fans,
    note_url, like_number, collect_number, comment_number, post_rank, is_mcn, base_reward,
    amount_of_reward, if(post_rank = 1, '', '稿费只结算最高点赞的一条') AS remark,
    douyin_name, douyin_url, like_number_1, collect_1, comment_1,
    cloud_name, cloud_phone, cloud_bank_number, cloud_id_number
FROM ranked_posts LEFT JOIN current_payees USING (nickname)

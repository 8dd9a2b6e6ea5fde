-- uses: ranked_posts, current_payees, held_back_payouts
SELECT
    cloud_bank_number,
    last(cloud_name ORDER BY registration_id) AS cloud_name,
    sum(amount)::BIGINT AS amount,
    count(*) AS posts,
    count(DISTINCT nickname) AS nicknames,
    count(DISTINCT campaign_id) AS campaigns
FROM ranked_posts JOIN current_payees USING (nickname)
WHERE amount > 0 AND submission_id NOT IN (SELECT submission_id FROM held_back_payouts)
GROUP BY cloud_bank_number

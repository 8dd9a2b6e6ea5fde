-- uses: ranked_posts, current_payees
SELECT
    submission_id, campaign_id, nickname, amount,
    CASE WHEN count(registration_id) = 0 THEN 'no_payee'
         WHEN count(registration_id) > 1 THEN 'shared_nickname'
         WHEN bool_and(regexp_full_match(cloud_bank_number, '\d+')) IS NOT TRUE THEN 'bad_card'
    END AS reason
FROM ranked_posts LEFT JOIN current_payees USING (nickname)
WHERE amount > 0
GROUP BY 1, 2, 3, 4
HAVING reason IS NOT NULL

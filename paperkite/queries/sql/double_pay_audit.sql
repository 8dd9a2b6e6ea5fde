-- uses: settle_payouts
SELECT
    nickname,
    count(DISTINCT registration_id) AS accounts,
    count(DISTINCT nullif(cloud_bank_number, '')) AS cards,
    count(DISTINCT submission_id) AS posts,
    sum(base_reward + amount_of_reward)::BIGINT // accounts AS amount_due,
    sum(base_reward + amount_of_reward)::BIGINT AS amount_listed,
    amount_listed - amount_due AS excess
FROM settle_payouts
GROUP BY nickname
HAVING accounts >= 2

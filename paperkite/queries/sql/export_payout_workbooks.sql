-- uses: settle_payouts
SELECT
    campaign_id,
    ((place - 1) // 1048575 + 1)::INTEGER AS file_num,
    count(*) AS data_rows,
    sum(base_reward)::BIGINT AS base_total,
    sum(amount_of_reward)::BIGINT AS bonus_total,
    nullif(first(nickname ORDER BY place), '') AS first_nickname,
    nullif(last(nickname ORDER BY place), '') AS last_nickname,
    min(nullif(cloud_bank_number, '')) AS lowest_card
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY campaign_id ORDER BY submission_id, registration_id
        ) AS place
    FROM settle_payouts
)
GROUP BY 1, 2

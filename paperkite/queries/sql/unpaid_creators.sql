-- uses: ranked_posts, current_payees, read_registrations
WITH owed AS (
    SELECT
        nickname, sum(amount)::BIGINT AS amount_due, count(*) AS posts,
        count(DISTINCT campaign_id) AS campaigns
    FROM ranked_posts ANTI JOIN current_payees USING (nickname)
    GROUP BY nickname
)
SELECT
    nickname,
    CASE WHEN count(registered_at) > 0 THEN 'superseded'
         WHEN count(registration_id) > 0 THEN 'bad_time'
         ELSE 'never_registered'
    END AS reason,
    amount_due, posts, campaigns
FROM owed LEFT JOIN read_registrations USING (nickname)
WHERE nickname != '' AND amount_due > 0
GROUP BY ALL

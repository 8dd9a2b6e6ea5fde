-- uses: settle_payouts, ranked_posts, parse_note_pages, parse_profile_pages, upsert_creator_master
WITH accounts AS (
    SELECT *, nullif(regexp_replace(red_id, '^[\pZ\s\x0B\x85]+|[\pZ\s\x0B\x85]+$', '', 'g'), '') AS id
    FROM (
        SELECT registration_id, red_id FROM payee_registrations
        UNION ALL BY NAME SELECT user_id, red_id, fetched_at, fetch_id FROM parse_profile_pages
        UNION ALL BY NAME SELECT user_id, red_id FROM upsert_creator_master
    )
), authors AS (
    SELECT DISTINCT ON (user_id) user_id AS author_id, id AS author_red_id
    FROM accounts
    WHERE id IS NOT NULL
    ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC
), pages AS (
    SELECT DISTINCT ON (url)
        url, author_id, (epoch_ms(published_ms) + INTERVAL 8 HOUR)::DATE AS published_on
    FROM parse_note_pages
    WHERE status = 'ok'
    ORDER BY fetched_at DESC, fetch_id DESC
)
SELECT
    submission_id, registration_id, campaign_id, base_reward + amount_of_reward AS amount,
    author_id, author_red_id, accounts.id AS payee_red_id, published_on,
    author_red_id = payee_red_id AS own_post,
    CASE WHEN published_on IS NOT NULL
        THEN (published_on < publish_start OR published_on > publish_end) IS NOT TRUE
    END AS in_period,
    CASE
        WHEN NOT own_post THEN 'other_author'
        WHEN NOT in_period THEN 'outside_period'
        WHEN own_post IS NULL OR in_period IS NULL THEN 'unverified'
        ELSE 'verified'
    END AS status
FROM settle_payouts
JOIN (SELECT submission_id, url FROM ranked_posts) USING (submission_id)
LEFT JOIN pages USING (url)
LEFT JOIN authors USING (author_id)
LEFT JOIN accounts USING (registration_id)
LEFT JOIN campaigns USING (campaign_id)
WHERE amount > 0

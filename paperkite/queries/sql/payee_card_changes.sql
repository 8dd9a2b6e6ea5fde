-- uses: read_registrations
SELECT
    registration_id,
    account AS red_id,
    registered_at,
    lag(card) OVER history AS old_card,
    card AS new_card,
    cloud_name IS DISTINCT FROM lag(cloud_name) OVER history AS name_changed
FROM (
    SELECT *, regexp_replace(cloud_bank_number, '[\s\v\x85\pZ]', '', 'g') AS card
    FROM read_registrations
)
WHERE account IS NOT NULL AND registered_at IS NOT NULL AND regexp_matches(card, '\d')
WINDOW history AS (PARTITION BY account ORDER BY registered_at, registration_id DESC)
QUALIFY old_card != new_card

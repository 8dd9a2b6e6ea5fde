-- The records of creators with an id, numbered in the order they were seen.
-- uses: creator_records
SELECT
    * EXCLUDE (market_home_url, site_home_url, origin_id, page_num, pos),
    row_number() OVER (
        PARTITION BY user_id ORDER BY fetched_at, source DESC, origin_id, page_num, pos
    ) AS sighting
FROM creator_records
WHERE user_id != ''

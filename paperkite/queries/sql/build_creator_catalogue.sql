-- uses: creator_records
SELECT
    origin_id AS capture_id, page_num, pos,
    * EXCLUDE (source, origin_id, page_num, pos, fetched_at)
FROM creator_records
WHERE source = 'search'

-- uses: expected_pages
SELECT
    endpoint, capture_id, page_num, bound, len(items) AS records,
    sum(len(items)) OVER (PARTITION BY endpoint, capture_id ORDER BY page_num)::BIGINT
        AS running_records
FROM expected_pages
WHERE good AND fatal_page IS NULL

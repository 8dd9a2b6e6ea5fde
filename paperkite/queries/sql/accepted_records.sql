-- The JSON records on the good pages of captures that are not rejected.
-- uses: expected_pages
SELECT
    endpoint, capture_id, page_num, fetched_at,
    generate_subscripts(items, 1)::INTEGER AS pos, unnest(items) AS record
FROM expected_pages
WHERE good AND fatal_page IS NULL

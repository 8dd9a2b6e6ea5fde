-- uses: expected_pages
SELECT
    endpoint, capture_id, page_num,
    CASE WHEN copies IS NULL THEN 'missing' WHEN doc IS NULL THEN 'not_json' ELSE 'refused'
    END AS reason,
    (doc ->> 'code')::INTEGER AS code,
    doc ->> 'msg' AS msg
FROM expected_pages
WHERE good IS NOT TRUE

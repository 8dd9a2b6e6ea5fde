-- Each page once, with whether it is good and the JSON records on it.
SELECT
    *,
    coalesce(CASE endpoint
        WHEN 'search' THEN (doc ->> 'success') = 'true'
        WHEN 'tasks' THEN (doc ->> 'code') = '0'
        ELSE (doc ->> 'code') = '0' AND (doc ->> 'success') = 'true'
    END, false) AS good,
    coalesce(if(endpoint = 'search', doc -> '$.data.kols[*]', doc -> '$.data.list[*]'), []) AS items
FROM (
    SELECT
        endpoint, capture_id, page_num, fetched_at, count(*) AS copies,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM api_pages
    WHERE endpoint IN ('search', 'tasks', 'heat')
    GROUP BY endpoint, capture_id, page_num, fetched_at, body
)

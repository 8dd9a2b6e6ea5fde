-- Every page from 1 to each capture's bound, landed or not, and the first that rejects it.
-- uses: landed_pages
WITH firsts AS (
    SELECT
        endpoint,
        capture_id,
        max(greatest(1, if(
            endpoint = 'search',
            ceil((doc ->> '$.data.total')::BIGINT / 20),
            (doc ->> '$.data.totalPage')::BIGINT
        ))) FILTER (page_num = 1 AND good) AS announced,
        min(page_num) FILTER (endpoint = 'heat' AND good AND page_num >= 1 AND len(items) = 0)
            AS first_empty
    FROM landed_pages
    GROUP BY 1, 2
), expected AS (
    SELECT *, unnest(generate_series(1, coalesce(bound, 1)))::INTEGER AS page_num
    FROM (
        SELECT
            endpoint, capture_id,
            if(announced IS NULL, NULL, least(announced, first_empty))::INTEGER AS bound
        FROM firsts
    )
)
SELECT
    *,
    min(page_num) FILTER (
        good IS NOT TRUE AND (endpoint != 'search' OR page_num = 1 OR doc IS NULL)
    ) OVER (PARTITION BY endpoint, capture_id) AS fatal_page
FROM expected LEFT JOIN landed_pages USING (endpoint, capture_id, page_num)

-- uses: accepted_records
WITH records AS (
    FROM accepted_records WHERE endpoint = 'heat'
), keyed AS (
    SELECT
        *, unnest(json_keys(record)) AS field, generate_subscripts(json_keys(record), 1) AS place
    FROM records
), typed AS (
    SELECT
        *,
        CASE json_type(record, '$."' || field || '"')
            WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
        END AS kind
    FROM keyed
)
SELECT
    field,
    row_number() OVER (ORDER BY min((capture_id, page_num, pos, place)))::INTEGER
        AS column_position,
    count(*) AS present,
    count(*) - count(kind) AS null_values,
    (SELECT count(*) FROM records) - count(*) AS absent,
    list_sort(list_distinct(list(kind))) AS kinds,
    min(fetched_at) AS first_seen
FROM typed
GROUP BY field

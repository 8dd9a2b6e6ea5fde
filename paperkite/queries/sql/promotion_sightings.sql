-- Every accepted promotion record with its usual fields as columns.
-- uses: accepted_records
SELECT
    capture_id, page_num, pos,
    record ->> 'heatId' AS heat_id,
    record ->> 'noteId' AS note_id,
    record ->> 'noteTitle' AS note_title,
    record ->> 'kolId' AS kol_id,
    record ->> 'heatStartTime' AS heat_start_time,
    (record ->> 'finished')::BOOLEAN AS finished,
    (record ->> 'budget')::DOUBLE AS budget,
    (record ->> 'spend')::DOUBLE AS spend,
    (record ->> 'impressions')::BIGINT AS impressions,
    (record ->> 'engagements')::BIGINT AS engagements,
    list_sort([k FOR k IN json_keys(record) IF k NOT IN (
        'heatId', 'noteId', 'noteTitle', 'kolId', 'heatStartTime', 'finished', 'budget', 'spend',
        'impressions', 'engagements'
    )]) AS other_keys,
    fetched_at AS last_seen
FROM accepted_records
WHERE endpoint = 'heat'

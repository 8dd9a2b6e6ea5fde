-- All submissions with trimmed texts, counts as numbers, their time and their first link.
SELECT
    * REPLACE (
        CASE WHEN regexp_full_match(fans, '[+-]?\d+(\.\d+)?') THEN fans::DOUBLE END AS fans
    ),
    CASE WHEN regexp_full_match(submission_time, '\d{4}[-/\d]+ [:\d]+') THEN try_strptime(
        submission_time,
        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y/%m/%d %H:%M:%S', '%Y/%m/%d %H:%M']
    ) END AS submitted_at,
    nullif(regexp_extract(note_url, 'https?://[^\s\v\x85\pZ]+'), '') AS url
FROM (
    SELECT
        submission_id,
        campaign_id,
        coalesce(note_url != '', false) AS linked,
        regexp_replace(
            COLUMNS('submitter|time|name|fans|url|_1'),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        ),
        coalesce(try_cast(regexp_extract(
            regexp_replace(COLUMNS('.*_number$'), '[^0-9.-]', '', 'g'), '^-?\d+$'
        ) AS BIGINT), 0)
    FROM submissions
)

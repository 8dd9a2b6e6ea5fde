WITH entries AS (
    SELECT
        submission_id,
        campaign_id,
        row_number() OVER (PARTITION BY campaign_id ORDER BY submission_id) AS position,
        fans AS raw_value,
        translate(
            regexp_replace(fans, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
            '０１２３４５６７８９', '0123456789'
        ) AS entry,
        CASE WHEN entry IS NULL THEN 'null_value'
             WHEN entry = '' THEN 'empty'
             WHEN regexp_matches(translate(entry, 'wW', ''), '[a-zA-Z]') THEN 'bad_letter'
             WHEN NOT regexp_matches(entry, '\d') THEN 'no_number'
        END AS fault,
        replace(entry, ' ', '') AS tight
    FROM submissions
), numbers AS (
    SELECT
        *,
        replace(tight, ',', if(regexp_full_match(tight, '\d+,\d+[wW万]?'), '.', '')) AS plain,
        regexp_matches(tight, '[wW万]') AS has_unit,
        has_unit OR contains(plain, '.') AS in_wan,
        try_cast(regexp_extract(plain, '\d+(\.\d+)?') AS DOUBLE) AS number,
        if(in_wan OR number < 100, number, number / 10000) AS result
    FROM entries
)
SELECT
    submission_id, campaign_id, position, raw_value,
    CASE WHEN fault IS NULL THEN printf('%.4f', result)::DOUBLE END AS wan,
    coalesce(fault, concat_ws(
        '; ',
        CASE WHEN NOT has_unit AND regexp_matches(entry, '\d{9}') THEN 'long_digits' END,
        CASE WHEN NOT in_wan AND number < 100 THEN 'small_integer' END,
        CASE WHEN result > 10 THEN 'very_large' END
    )) AS issues
FROM numbers

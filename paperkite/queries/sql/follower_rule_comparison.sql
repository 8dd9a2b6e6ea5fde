-- uses: normalize_follower_counts
SELECT
    raw_value,
    entries,
    coalesce(with_unit, if(rest >= 10000, rest / 10000, rest), 0) AS simple_wan,
    strict_wan,
    coalesce(abs(simple_wan - strict_wan) < 0.00006, false) AS agree
FROM (
    SELECT
        raw_value,
        wan AS strict_wan,
        count(*) AS entries,
        try_cast(regexp_extract(raw_value, '(\d+(\.\d+)?)[\s\v\x85\pZ]*万', 1) AS DOUBLE)
            AS with_unit,
        try_cast(regexp_replace(raw_value, '[^0-9.-]', '', 'g') AS DOUBLE) AS rest
    FROM normalize_follower_counts
    WHERE raw_value IS NOT NULL
    GROUP BY raw_value, wan
)

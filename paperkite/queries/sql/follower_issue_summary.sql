-- uses: normalize_follower_counts
SELECT
    campaign_id,
    count(*) AS entries,
    count(*) FILTER (issues != '') AS with_issues,
    count(*) FILTER (wan IS NULL) AS unrecognised,
    count(*) FILTER (issues = 'null_value') AS null_value,
    count(*) FILTER (issues = 'empty') AS empty_text,
    count(*) FILTER (issues = 'bad_letter') AS bad_letter,
    count(*) FILTER (issues = 'no_number') AS no_number,
    count(*) FILTER (contains(issues, 'long_digits')) AS long_digits,
    count(*) FILTER (contains(issues, 'small_integer')) AS small_integer,
    count(*) FILTER (contains(issues, 'very_large')) AS very_large
FROM normalize_follower_counts
GROUP BY campaign_id

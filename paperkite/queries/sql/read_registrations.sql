-- All registrations with trimmed texts, their time, and the account id as it was typed.
SELECT
    *,
    CASE WHEN regexp_full_match(submitted_at, '\d{4}[-/\d]+ [:\d]+') THEN try_strptime(
        submitted_at,
        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y/%m/%d %H:%M:%S', '%Y/%m/%d %H:%M']
    ) END AS registered_at
FROM (
    SELECT
        registration_id,
        red_id AS account,
        regexp_replace(
            COLUMNS(* EXCLUDE registration_id), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        )
    FROM payee_registrations
)

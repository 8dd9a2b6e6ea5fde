-- uses: cost_ledger, upsert_heat_promotions, upsert_creator_master
SELECT
    nullif(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS account_name,
    count(amount) AS entries,
    count(heat_id) AS promotions,
    round(coalesce(sum(amount), 0), 2) AS booked,
    round(coalesce(sum(spend), 0), 2) AS billed,
    round(booked - billed, 2) AS difference,
    CASE
        WHEN account_name IS NULL THEN 'unattributed'
        WHEN entries = 0 THEN 'not_booked'
        WHEN promotions = 0 THEN 'not_billed'
        WHEN difference = 0 THEN 'matched'
        ELSE 'differs'
    END AS status
FROM (
    SELECT account_name AS name, amount FROM cost_ledger WHERE entry_type = '加热费用'
    UNION ALL BY NAME
    SELECT name, heat_id, spend
    FROM upsert_heat_promotions LEFT JOIN upsert_creator_master ON user_id = kol_id
)
GROUP BY 1

SELECT
    row_number() OVER (
        ORDER BY cost_date NULLS LAST, account_name NULLS LAST, entry_type, campaign_id, amount
    ) AS position,
    *
FROM (
    SELECT campaign_id, cost_date, account_name, '点评藏' AS entry_type, likes::DOUBLE AS amount
    FROM cost_sheet
    UNION ALL
    SELECT campaign_id, cost_date, account_name, if(total_cost IS NULL, '加热费用', '达人费用'), cost
    FROM cost_sheet
)
WHERE amount IS NOT NULL

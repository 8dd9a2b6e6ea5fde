-- uses: cost_ledger
SELECT
    CASE grouping(brand_id, campaign_id, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'campaign' WHEN 3 THEN 'brand' ELSE 'total'
    END AS level,
    brand_id, campaign_id, month,
    count(*) AS entries,
    sum(if(entry_type = '点评藏', amount, 0))::BIGINT AS engagement,
    round(sum(if(entry_type = '达人费用', amount, 0)), 2) AS creator_fees,
    round(sum(if(entry_type = '加热费用', amount, 0)), 2) AS promotion_fees
FROM (
    SELECT
        coalesce(brand_id, 'unknown') AS brand_id, campaign_id,
        coalesce(strftime(cost_date, '%Y-%m'), 'unknown') AS month, entry_type, amount
    FROM cost_ledger LEFT JOIN campaigns USING (campaign_id)
)
GROUP BY ROLLUP (brand_id, campaign_id, month)
HAVING entries > 0

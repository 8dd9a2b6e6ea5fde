-- uses: ranked_posts, cost_rollup, campaign_kpi_report
SELECT
    campaign_id,
    product_name,
    coalesce(p.amount, 0) AS payouts,
    coalesce(c.creator_fees, 0) AS creator_fees,
    coalesce(c.promotion_fees, 0) AS promotion_fees,
    round(payouts + coalesce(c.creator_fees + c.promotion_fees, 0), 2) AS total_spend,
    coalesce(c.engagement, 0) AS engagement,
    if(c.engagement > 0, total_spend / c.engagement, NULL) AS cost_per_engagement,
    coalesce(k.met, 0) AS targets_met
FROM campaigns
LEFT JOIN (
    SELECT campaign_id, sum(amount)::BIGINT AS amount FROM ranked_posts GROUP BY 1
) p USING (campaign_id)
LEFT JOIN (FROM cost_rollup WHERE level = 'campaign') c USING (campaign_id)
LEFT JOIN (
    SELECT campaign_id, count_if(met)::INTEGER AS met FROM campaign_kpi_report GROUP BY 1
) k USING (campaign_id)

-- uses: upsert_heat_promotions, upsert_creator_master
SELECT
    *,
    if(impressions > 0, 1000 * spend / impressions, NULL) AS cost_per_thousand,
    if(engagements > 0, spend / engagements, NULL) AS cost_per_engagement
FROM (
    SELECT
        coalesce(content_tags[1], 'unknown') AS category,
        coalesce(list_max([t FOR t IN [0, 1000, 5000, 10000, 50000] IF t <= fans_num]), -1)::BIGINT
            AS fans_tier,
        count(*) AS promotions,
        round(sum(spend), 2) AS spend,
        sum(impressions)::BIGINT AS impressions,
        sum(engagements)::BIGINT AS engagements
    FROM upsert_heat_promotions LEFT JOIN upsert_creator_master ON user_id = kol_id
    WHERE spend + impressions + engagements IS NOT NULL
    GROUP BY 1, 2
)

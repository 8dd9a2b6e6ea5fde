-- uses: promotion_sightings
SELECT
    heat_id,
    day,
    lag(day) OVER days AS previous_day,
    round(spend - lag(spend, 1, 0) OVER days, 2) AS spend,
    impressions - lag(impressions, 1, 0) OVER days AS impressions,
    engagements - lag(engagements, 1, 0) OVER days AS engagements
FROM (
    SELECT *, last_seen::DATE AS day
    FROM promotion_sightings
    WHERE heat_id IS NOT NULL AND spend + impressions + engagements IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY heat_id, day ORDER BY (last_seen, capture_id, page_num, pos) DESC
    ) = 1
)
WINDOW days AS (PARTITION BY heat_id ORDER BY day)

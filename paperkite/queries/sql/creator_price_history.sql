-- uses: creator_sightings
SELECT
    user_id,
    row_number() OVER versions::INTEGER AS version,
    picture_price,
    video_price,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER versions AS valid_to,
    count(*) AS sightings
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_id ORDER BY sighting)
            - row_number() OVER (PARTITION BY user_id, picture_price, video_price ORDER BY sighting)
            AS run
    FROM creator_sightings
    WHERE picture_price IS NOT NULL AND video_price IS NOT NULL
)
GROUP BY user_id, picture_price, video_price, run
WINDOW versions AS (PARTITION BY user_id ORDER BY min(sighting))

-- uses: creator_sightings
SELECT
    * EXCLUDE (source, fetched_at, sighting),
    source,
    min(fetched_at) OVER (PARTITION BY user_id) AS first_seen,
    fetched_at AS last_seen
FROM creator_sightings
QUALIFY sighting = max(sighting) OVER (PARTITION BY user_id)

-- uses: promotion_sightings
SELECT * EXCLUDE (capture_id, page_num, pos)
FROM promotion_sightings
WHERE heat_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY heat_id ORDER BY (last_seen, capture_id, page_num, pos) DESC
) = 1

-- uses: promotion_sightings
SELECT * EXCLUDE last_seen
FROM promotion_sightings
WHERE try_cast(regexp_extract(heat_start_time, '^\d{4}-\d\d-\d\d') AS DATE)
    BETWEEN DATE '2025-11-03' AND DATE '2025-12-18'

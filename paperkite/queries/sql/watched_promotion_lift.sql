-- uses: parse_note_pages, upsert_heat_promotions, upsert_creator_master
-- reads: watch_captures as web_captures
WITH watched AS (
    SELECT
        note_id,
        first(visit ORDER BY fetched_at, fetch_id) AS early,
        last(visit ORDER BY fetched_at, fetch_id) AS late,
        any_value(author_id ORDER BY fetched_at, fetch_id) AS user_id
    FROM parse_note_pages AS visit
    WHERE note_id IS NOT NULL AND likes IS NOT NULL
    GROUP BY 1
), starts AS (
    SELECT note_id, min(try_strptime(heat_start_time, '%Y-%m-%d %H:%M:%S'))
        FILTER (regexp_full_match(heat_start_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')) AS began
    FROM upsert_heat_promotions
    GROUP BY 1
), notes AS (
    SELECT
        coalesce(list_max([t FOR t IN [0, 1000, 5000, 10000, 50000] IF t <= fans_num]), -1)::BIGINT
            AS fans_tier,
        starts.note_id IS NOT NULL AS promoted,
        ln(late.likes / early.likes) AS growth,
        late.likes
    FROM watched LEFT JOIN starts USING (note_id) LEFT JOIN upsert_creator_master USING (user_id)
    WHERE early.likes > 0 AND late.likes > 0
        AND epoch_ms(early.fetched_at) - early.published_ms <= (8 + 2) * 3600000
        AND epoch_ms(late.fetched_at) - early.published_ms >= (8 + 168) * 3600000
        AND (NOT promoted OR began > early.fetched_at AND began < late.fetched_at)
), tiers AS (
    SELECT
        fans_tier,
        count(*) FILTER (promoted) AS promoted_notes,
        count(*) FILTER (NOT promoted) AS control_notes,
        sqrt(var_samp(growth) FILTER (promoted) / promoted_notes
            + var_samp(growth) FILTER (NOT promoted) / control_notes) AS s,
        avg(growth) FILTER (promoted) - avg(growth) FILTER (NOT promoted) + 0 * s AS d,
        sum(likes) FILTER (promoted) AS likes
    FROM notes
    GROUP BY ROLLUP (fans_tier)
    HAVING count(*) > 0
)
SELECT
    fans_tier, promoted_notes, control_notes, exp(d) AS lift, exp(d - 1.96 * s) AS lift_low,
    exp(d + 1.96 * s) AS lift_high, likes * (1 - 1 / lift) AS extra_likes
FROM tiers

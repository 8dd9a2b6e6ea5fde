-- uses: read_submissions, parse_note_pages
SELECT
    submission_id, campaign_id, url, fetch_id,
    like_number AS claimed_likes,
    likes AS captured_likes,
    CASE WHEN like_number >= 10000 THEN 300 WHEN like_number >= 1000 THEN 50 ELSE 0
    END::BIGINT AS claimed_bonus,
    CASE WHEN likes >= 10000 THEN 300 WHEN likes >= 1000 THEN 50 ELSE 0
    END::BIGINT AS captured_bonus,
    claimed_bonus > captured_bonus AS overclaimed
FROM read_submissions JOIN parse_note_pages USING (url)
WHERE likes IS NOT NULL AND abs(epoch(fetched_at - submitted_at)) <= 72 * 3600
QUALIFY row_number() OVER (
    PARTITION BY submission_id ORDER BY abs(epoch(fetched_at - submitted_at)), fetch_id DESC
) = 1

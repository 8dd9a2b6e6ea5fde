-- uses: read_submissions, parse_note_pages
SELECT
    submission_id, fetch_id, url, submitted_at, fetched_at, status,
    like_number AS claimed_likes,
    likes AS captured_likes,
    if(like_number < likes, 0, like_number - likes) AS shortfall
FROM read_submissions JOIN parse_note_pages USING (url)
WHERE fetched_at BETWEEN submitted_at AND submitted_at + INTERVAL 72 HOUR

-- uses: note_metrics_with_authors, recent_notes_audit, cost_ledger
SELECT
    campaign_id,
    report,
    ((place - 1) // 1048575 + 1)::INTEGER AS file_num,
    printf('%s-%d-%04d_20260105_093000.xlsx', report, campaign_id, file_num) AS file_name,
    count(*) AS data_rows,
    sum(length(texts))::BIGINT AS text_length,
    nullif(first(entry ORDER BY place), '') AS first_entry,
    nullif(last(entry ORDER BY place), '') AS last_entry,
    round(sum(amount), 2) AS amount_total
FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, report ORDER BY major, minor) AS place
    FROM (
        SELECT
            campaign_id, 'notes' AS report, line_id AS major, url AS entry,
            concat(url, title, like_text, collect_text, comment_text, profile_url, author_id,
                   nickname, red_id, fans_text) AS texts
        FROM note_metrics_with_authors
        UNION ALL BY NAME
        SELECT
            campaign_id, 'audit' AS report, line_id AS major, feed_pos AS minor, note_url AS entry,
            concat(profile_url, note_url, nickname, fans_text, title, keywords, description,
                   like_text, collect_text, comment_text) AS texts
        FROM recent_notes_audit
        UNION ALL BY NAME
        SELECT
            campaign_id, 'costs' AS report, position AS major, account_name AS entry,
            concat(account_name, entry_type) AS texts, amount
        FROM cost_ledger
    )
)
GROUP BY 1, 2, 3

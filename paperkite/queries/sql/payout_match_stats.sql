-- uses: settle_payouts, current_payees
SELECT
    campaign_id,
    count(DISTINCT [nickname]) AS submitted_nicknames,
    (SELECT count(DISTINCT [nickname]) FROM current_payees) AS registered_nicknames,
    count(DISTINCT nickname) FILTER (cloud_name IS NOT NULL) AS matched_nicknames
FROM settle_payouts
GROUP BY campaign_id

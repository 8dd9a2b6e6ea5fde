WITH days AS (
    SELECT
        regexp_replace(account_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS account_name,
        cost_date, sum(coalesce(cost, 0)) AS cost, sum(coalesce(likes, 0)) AS likes
    FROM cost_sheet
    GROUP BY 1, 2
)
SELECT
    d.account_name,
    d.cost_date,
    round(any_value(d.cost), 2) AS day_cost,
    round(sum(e.cost) FILTER (d.cost_date - e.cost_date < 7), 2) AS week_cost,
    sum(e.likes) FILTER (d.cost_date - e.cost_date < 7)::BIGINT AS week_engagement,
    if(week_engagement > 0, week_cost / week_engagement, NULL) AS week_cost_per_engagement,
    round(sum(e.cost), 2) AS cost_to_date
FROM days d JOIN days e ON d.account_name = e.account_name AND e.cost_date <= d.cost_date
WHERE d.account_name != ''
GROUP BY 1, 2

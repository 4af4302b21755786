WITH versions AS (
    SELECT v.*, coalesce(nullif(a.geo, ''), 'Unknown') AS geo,
        (date_trunc('quarter', close_date - INTERVAL 1 MONTH) + INTERVAL 1 MONTH)::DATE AS quarter_start,
        lead(v.system_modstamp::DATE, 1, DATE '9999-12-31')
            OVER (PARTITION BY opportunity_id ORDER BY v.system_modstamp) AS replaced_on
    FROM opportunity_versions AS v LEFT JOIN crm_accounts AS a USING (account_id)
), targets AS (
    SELECT (date_trunc('quarter', l.period_month - INTERVAL 1 MONTH) + INTERVAL 1 MONTH)::DATE
            AS quarter_start,
        coalesce(nullif(sales_geo, ''), 'Unknown') AS geo, amount
    FROM (SELECT DISTINCT * FROM ledger_lines) AS l LEFT JOIN ledger_setup USING (department_id)
    WHERE NOT is_deleted AND budget_category = 'Plan' AND l.account_number = '9000'
        AND l.period_month IS NOT NULL
    UNION ALL
    SELECT quarter_start, geo, NULL FROM versions WHERE NOT is_deleted
), days AS (
    SELECT quarter_start, geo, coalesce(sum(amount), 0) AS target_net_arr,
        unnest(range(quarter_start - INTERVAL 6 MONTH,
            least(quarter_start + INTERVAL 3 MONTH, DATE '2024-02-01'), INTERVAL 1 DAY))::DATE
            AS snapshot_date
    FROM targets GROUP BY quarter_start, geo
), counted AS (
    SELECT days.*, stage_name, net_arr,
        if(order_type IN ('New', 'Growth') AND stage_name[2] = '-', stage_name[1], NULL) AS step
    FROM days LEFT JOIN versions AS v
        ON v.quarter_start = days.quarter_start AND v.geo = days.geo AND NOT is_deleted
        AND system_modstamp::DATE <= snapshot_date AND snapshot_date < replaced_on
)
SELECT quarter_start, geo, snapshot_date,
    (91 - ((quarter_start + INTERVAL 3 MONTH)::DATE - snapshot_date))::INT AS quarter_day,
    coalesce(sum(net_arr) FILTER (stage_name = 'Closed Won'), 0) AS won_net_arr,
    coalesce(sum(net_arr) FILTER (step BETWEEN '1' AND '7'), 0) AS open_1plus_net_arr,
    coalesce(sum(net_arr) FILTER (step BETWEEN '3' AND '7'), 0) AS open_3plus_net_arr,
    coalesce(sum(net_arr) FILTER (step BETWEEN '4' AND '7'), 0) AS open_4plus_net_arr,
    target_net_arr,
    if(target_net_arr > won_net_arr, open_1plus_net_arr::DOUBLE / (target_net_arr - won_net_arr), NULL)
        AS coverage
FROM counted GROUP BY quarter_start, geo, snapshot_date, target_net_arr

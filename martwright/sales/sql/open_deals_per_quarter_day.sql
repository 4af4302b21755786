WITH days AS (
    SELECT today::DATE AS snapshot_date,
        (date_trunc('quarter', today - INTERVAL 1 MONTH) + INTERVAL 4 MONTH)::DATE - 1 AS quarter_end
    FROM (SELECT unnest(range(min(system_modstamp)::DATE, DATE '2024-02-01', INTERVAL 1 DAY)) AS today
        FROM opportunity_versions)
), regions AS (
    SELECT geo FROM crm_accounts WHERE geo <> '' UNION SELECT 'Unknown'
), deal_days AS (
    SELECT * FROM days, (SELECT DISTINCT opportunity_id AS deal FROM opportunity_versions)
), states AS (
    SELECT snapshot_date, coalesce(nullif(geo, ''), 'Unknown') AS geo, net_arr, stage_name,
        NOT regexp_matches(stage_name, 'Closed|Unqualified|Duplicate') AS is_open,
        ceil(date_diff('month', quarter_end, close_date) / 3) AS ahead
    FROM deal_days
    ASOF JOIN opportunity_versions AS state
        ON opportunity_id = deal AND snapshot_date + 1 > state.system_modstamp
    LEFT JOIN crm_accounts USING (account_id)
    WHERE NOT state.is_deleted
), sums AS (
    SELECT snapshot_date, geo, quarter_end, (90 - (quarter_end - snapshot_date))::INT AS quarter_day,
        coalesce(sum(net_arr) FILTER (is_open AND ahead = 0), 0) AS open_net_arr,
        coalesce(sum(net_arr) FILTER (is_open AND ahead = 1), 0) AS open_next_net_arr,
        coalesce(sum(net_arr) FILTER (is_open AND ahead = 2), 0) AS open_second_net_arr,
        coalesce(sum(net_arr) FILTER (stage_name = 'Closed Won' AND ahead = 0), 0) AS won_net_arr
    FROM days CROSS JOIN regions LEFT JOIN states USING (snapshot_date, geo) GROUP BY ALL
)
SELECT * EXCLUDE (quarter_end), open_net_arr::DOUBLE / nullif(greatest(0,
    max(won_net_arr) FILTER (quarter_day = 90) OVER (PARTITION BY geo, quarter_end) - won_net_arr
), 0) AS coverage
FROM sums

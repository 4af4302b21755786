WITH deals AS (
    SELECT * FROM opportunity_versions
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC) = 1
), daily AS (
    SELECT *, system_modstamp::DATE AS report_date FROM opportunity_versions
    QUALIFY row_number() OVER (
        PARTITION BY opportunity_id, report_date ORDER BY system_modstamp DESC) = 1
)
SELECT opportunity_id, report_date, 'Change' AS motion, 'Open' AS deal_status, owner_id,
    (coalesce(net_arr, 0) - coalesce(lag(net_arr) OVER (
        PARTITION BY opportunity_id ORDER BY report_date), 0))::DECIMAL(38, 2) AS delta_net_arr
FROM daily WHERE NOT is_deleted AND NOT regexp_matches(stage_name, 'Closed|Unqualified|Duplicate')
QUALIFY delta_net_arr <> 0
UNION ALL
SELECT opportunity_id, close_date, 'Removal', if(stage_name = 'Closed Won', 'Won', 'Lost'),
    owner_id, -abs(net_arr)
FROM deals
WHERE NOT is_deleted AND (stage_name = 'Closed Won' OR contains(stage_name, 'Lost'))
    AND net_arr <> 0 AND close_date < DATE '2024-02-01'

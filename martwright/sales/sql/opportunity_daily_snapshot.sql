WITH deals AS (
    SELECT * FROM opportunity_versions
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC) = 1
), days AS (
    SELECT opportunity_id, unnest(
        range(min(system_modstamp)::DATE, DATE '2024-02-01', INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM opportunity_versions GROUP BY opportunity_id
)
SELECT days.*, state.system_modstamp AS valid_from, state.stage_name, state.net_arr,
    state.close_date, deals.stage_name AS live_stage_name, deals.net_arr AS live_net_arr,
    (deals.net_arr - state.net_arr)::DECIMAL(38, 2) AS net_arr_drift,
    snapshot_date = last_day(snapshot_date) AS is_month_end
FROM days
ASOF JOIN opportunity_versions AS state
    ON state.opportunity_id = days.opportunity_id AND snapshot_date + 1 > state.system_modstamp
JOIN deals ON deals.opportunity_id = days.opportunity_id
WHERE NOT state.is_deleted

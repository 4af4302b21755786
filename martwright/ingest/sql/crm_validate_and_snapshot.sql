WITH seen AS (
    SELECT DISTINCT versions.*
    FROM generate_series(TIMESTAMP '2023-11-01 07:00:00', TIMESTAMP '2024-02-01 07:00:00',
        INTERVAL 1 MONTH) AS runs(run_at)
    JOIN opportunity_versions AS versions ON system_modstamp <= run_at
    QUALIFY system_modstamp = max(system_modstamp) OVER (PARTITION BY opportunity_id, run_at)
)
SELECT opportunity_id, system_modstamp AS valid_from,
    lead(system_modstamp) OVER (PARTITION BY opportunity_id ORDER BY system_modstamp) AS valid_to,
    stage_name, net_arr, close_date, is_deleted
FROM seen

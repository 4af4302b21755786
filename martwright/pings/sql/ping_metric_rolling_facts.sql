WITH pings AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS document
    FROM usage_pings
    WHERE uuid IS NOT NULL AND NOT contains(app_version, 'VERSION')
        AND created_at >= DATE '2023-04-01' AND created_at < DATE '2024-05-01'
), metrics AS (
    SELECT pings.id AS ping_id, replace(fullkey[3:], '"', '') AS metrics_path, uuid, host_id,
        created_at::DATE AS ping_date, try_cast(atom AS BIGINT) AS number
    FROM pings, json_tree(document)
    WHERE type IN ('BIGINT', 'UBIGINT') AND fullkey LIKE '$.%' AND NOT contains(fullkey, '[')
)
SELECT * EXCLUDE (number),
    CASE WHEN regexp_matches(metrics_path, '^(counts|usage_by_stage)\.') THEN 'all'
        WHEN regexp_matches(metrics_path, '^(counts|usage_by_stage)_monthly\.') THEN '28d'
    END AS time_frame,
    if(number = -1, 0, number) AS metric_value, number = -1 AS has_timed_out,
    ping_date >= DATE '2023-11-01' AS in_six_months
FROM metrics WHERE number IS NOT NULL

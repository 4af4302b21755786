WITH monthly_pings AS (
    SELECT *, date_trunc('month', created_at)::DATE AS ping_month,
        CASE WHEN json_valid(payload) THEN payload END AS document
    FROM usage_pings
    WHERE uuid IS NOT NULL AND host_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uuid, host_id, ping_month ORDER BY created_at DESC, id DESC) = 1
), metrics AS (
    SELECT uuid, host_id, ping_month, replace(fullkey[3:], '"', '') AS metrics_path,
        CASE WHEN regexp_matches(metrics_path, '^(counts|usage_by_stage)\.') THEN 'all'
            WHEN regexp_matches(metrics_path, '^(counts|usage_by_stage)_monthly\.') THEN '28d'
        END AS time_frame,
        try_cast(atom AS BIGINT) AS metric_value
    FROM monthly_pings, json_tree(document)
    WHERE type IN ('BIGINT', 'UBIGINT') AND NOT contains(fullkey, '[')
)
SELECT *, if(time_frame = '28d', metric_value, greatest(0, metric_value - lag(metric_value, 1, 0)
    OVER (PARTITION BY uuid, host_id, metrics_path ORDER BY ping_month))) AS monthly_value
FROM metrics WHERE time_frame IS NOT NULL AND metric_value <> -1

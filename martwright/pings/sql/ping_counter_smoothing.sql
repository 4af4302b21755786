WITH monthly_pings AS (
    SELECT *, date_trunc('month', created_at)::DATE AS ping_month,
        CASE WHEN json_valid(payload) THEN payload END AS document
    FROM usage_pings
    WHERE uuid IS NOT NULL AND host_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uuid, host_id, ping_month ORDER BY created_at DESC, id DESC) = 1
), spine AS (
    SELECT uuid, host_id, unnest(
        generate_series(min(ping_month), max(ping_month), INTERVAL 1 MONTH))::DATE AS ping_month
    FROM monthly_pings GROUP BY 1, 2
), paths(metrics_path) AS (
    VALUES ('counts.ci_builds'), ('counts.issues'), ('counts.merge_requests')
), readings AS (
    SELECT uuid, host_id, metrics_path, ping_month AS snapshot_month,
        CASE WHEN json_type(document, '$.' || metrics_path) = 'UBIGINT'
            THEN try_cast(document->>('$.' || metrics_path) AS BIGINT) END AS counter_value,
        if(counter_value IS NULL, NULL, created_at::DATE) AS read_on
    FROM spine LEFT JOIN monthly_pings USING (uuid, host_id, ping_month), paths
), differences AS (
    SELECT *, counter_value - lag(counter_value IGNORE NULLS) OVER series AS since_last_ping,
        read_on - lag(read_on IGNORE NULLS) OVER series AS days,
        lag(read_on IGNORE NULLS) OVER series IS NOT NULL AS has_started
    FROM readings
    WINDOW series AS (PARTITION BY uuid, host_id, metrics_path ORDER BY snapshot_month)
), rates AS (
    SELECT *, first_value(days IGNORE NULLS) OVER onward AS span,
        day(last_day(snapshot_month)) * first_value(since_last_ping IGNORE NULLS) OVER onward
            AS scaled
    FROM differences WINDOW onward AS (PARTITION BY uuid, host_id, metrics_path
        ORDER BY snapshot_month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT uuid, host_id, metrics_path, snapshot_month, counter_value, since_last_ping,
    if(has_started, sign(scaled) * ((2 * abs(scaled) + span) // (2 * span)), NULL)
        AS estimated_monthly
FROM rates

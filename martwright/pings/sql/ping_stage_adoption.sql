WITH monthly_pings AS (
    SELECT *, date_trunc('month', created_at)::DATE AS ping_month,
        CASE WHEN json_valid(payload) THEN payload END AS document
    FROM usage_pings
    WHERE uuid IS NOT NULL AND host_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uuid, host_id, ping_month ORDER BY created_at DESC, id DESC) = 1
), paired AS (
    SELECT uuid, host_id, ping_month, document,
        lag(document) OVER (PARTITION BY uuid, host_id ORDER BY ping_month) AS previous
    FROM monthly_pings
), features AS (
    SELECT paired.*, stage.key AS stage_name, try_cast(feature.atom AS BIGINT) AS reading,
        previous->format('$.usage_by_stage."{}"."{}"', stage.key, feature.key) AS earlier,
        reading - if(json_type(earlier) = 'UBIGINT', try_cast(earlier AS BIGINT), NULL) AS growth
    FROM paired, json_each(document, '$.usage_by_stage') AS stage, json_each(stage.value) AS feature
    WHERE stage.type = 'OBJECT' AND feature.type = 'UBIGINT'
), installations AS (
    SELECT uuid, host_id, ping_month, stage_name,
        coalesce(try_cast(document->>'active_user_count' AS BIGINT), 0) AS users,
        sum(if(growth >= 0, growth, reading)) AS change
    FROM features GROUP BY ALL
)
SELECT ping_month, stage_name, count(*) AS reporting_installations,
    count(*) FILTER (change > 0) AS active_installations,
    sum(if(change > 0, users, 0))::BIGINT AS stage_users, sum(change)::BIGINT AS total_change
FROM installations GROUP BY ALL

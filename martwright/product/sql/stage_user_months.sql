WITH builds AS (
    SELECT * FROM ci_builds
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), users AS (
    SELECT * FROM app_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), notes AS (
    SELECT DISTINCT * FROM issue_notes
), conformed AS (
    SELECT 'verify' AS stage_name, user_id, namespace_id, created_at FROM builds
    UNION ALL
    SELECT if(noteable_type = 'MergeRequest', 'create', 'plan'), author_id, namespace_id, created_at
    FROM notes WHERE NOT is_system AND noteable_type IN ('Issue', 'Epic', 'MergeRequest')
), monthly AS (
    SELECT date_trunc('month', created_at)::DATE AS event_month, namespace_id, user_id, stage_name,
        count(*) AS event_count, count(DISTINCT created_at::DATE) AS active_days
    FROM conformed
    WHERE user_id IS NOT NULL AND namespace_id IS NOT NULL
        AND created_at >= last_day(created_at) - 27
    GROUP BY ALL
)
SELECT monthly.*, coalesce(plan_name, 'free') AS plan_at_month_end,
    (last_day(event_month) + 1 - users.created_at::DATE)::INT AS days_since_user_creation
FROM monthly
ASOF LEFT JOIN namespace_copies AS copies
    ON copies.id = namespace_id AND epoch(last_day(event_month) + 1) >= copies._uploaded_at
LEFT JOIN users ON users.id = user_id

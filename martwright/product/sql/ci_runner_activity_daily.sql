WITH builds AS (
    SELECT * FROM ci_builds
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), newest AS (
    SELECT * FROM namespace_copies
    WHERE right(_task_instance, 8) = (SELECT max(right(_task_instance, 8)) FROM namespace_copies)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _uploaded_at DESC) = 1
), fact AS (
    SELECT *, if(namespace_id IN (SELECT id FROM newest), namespace_id, -1) AS dim_namespace_id,
        if(user_id IN (SELECT id FROM app_users), user_id, -1) AS dim_user_id
    FROM builds WHERE started_at IS NOT NULL
)
SELECT started_at::DATE AS report_date, dim_namespace_id,
    coalesce(is_shared_runner, false) AS is_shared_runner, count(*) AS build_count,
    count(*) FILTER (build_status = 'failed') AS failed_count,
    count(DISTINCT nullif(dim_user_id, -1)) AS user_count,
    sum(date_diff('second', started_at, finished_at))::BIGINT AS duration_seconds
FROM fact GROUP BY 1, 2, 3

WITH first_run AS (
    SELECT * FROM ci_builds WHERE _uploaded_at < epoch(DATE '2023-12-01')
), two_runs AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM ci_builds
    WHERE _uploaded_at < epoch(DATE '2024-01-01')
        AND (updated_at >= (SELECT max(updated_at) FROM first_run)) IS NOT FALSE
), three_runs AS (
    SELECT * FROM two_runs
    UNION ALL
    SELECT * FROM ci_builds WHERE (updated_at >= (SELECT max(updated_at) FROM two_runs)) IS NOT FALSE
)
SELECT id, namespace_id, user_id, build_status,
    CASE failure_reason WHEN 0 THEN 'unknown_failure' WHEN 1 THEN 'config_error'
        WHEN 2 THEN 'external_validation_failure' WHEN 3 THEN 'user_not_verified'
        WHEN 20 THEN 'activity_limit_exceeded' WHEN 21 THEN 'size_limit_exceeded'
    END AS failure_name,
    finished_at, updated_at
FROM three_runs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1

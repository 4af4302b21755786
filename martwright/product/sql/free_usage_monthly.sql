WITH RECURSIVE builds AS (
    SELECT * FROM ci_builds
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), copies AS (
    SELECT *, strptime(right(_task_instance, 8), '%Y%m%d')::DATE AS copy_day
    FROM namespace_copies
    QUALIFY row_number() OVER (PARTITION BY id, copy_day ORDER BY _uploaded_at DESC) = 1
), trees AS (
    SELECT copy_day, id AS root, coalesce(plan_name, 'free') AS root_plan, id
    FROM copies WHERE parent_id IS NULL
    UNION ALL
    SELECT trees.copy_day, root, root_plan, child.id
    FROM trees JOIN copies AS child ON child.parent_id = trees.id AND child.copy_day = trees.copy_day
), members AS (
    SELECT *, date_trunc('month', copy_day)::DATE AS reporting_month FROM trees
    WHERE root_plan IN ('free', 'trial')
        AND copy_day IN (SELECT max(copy_day) FROM copies GROUP BY date_trunc('month', copy_day))
), activity AS (
    SELECT namespace_id, created_at::DATE AS day, id AS build_id, user_id, NULL::BIGINT AS issue_id
    FROM builds
    UNION ALL
    SELECT namespace_id, created_at::DATE, NULL, NULL, noteable_id
    FROM issue_notes WHERE noteable_type = 'Issue'
), pings AS (
    SELECT *, date_trunc('month', created_at)::DATE AS reporting_month,
        [if(json_type(v) = 'UBIGINT', try_cast(v AS BIGINT), NULL) FOR v IN json_extract(
            CASE WHEN json_valid(payload) THEN payload END,
            ['$.counts.ci_builds', '$.counts.issues', '$.usage_by_stage_monthly.verify.build_users'])]
            AS counters
    FROM usage_pings
    WHERE uuid IS NOT NULL AND host_id IS NOT NULL
        AND (edition IN ('CE', 'EE Free') OR license_expires_on < created_at)
    QUALIFY row_number() OVER (
        PARTITION BY uuid, host_id, reporting_month ORDER BY created_at DESC, id DESC) = 1
), usage AS (
    SELECT reporting_month, 'Self-Managed' AS delivery_type, uuid, host_id, NULL::BIGINT AS namespace_id,
        counters[1] AS builds, counters[2] AS issues, counters[3] AS build_users
    FROM pings
    UNION ALL
    SELECT reporting_month, 'SaaS', NULL, NULL, root, count(build_id), count(DISTINCT issue_id),
        count(DISTINCT user_id) FILTER (day > copy_day - 28)
    FROM members LEFT JOIN activity ON namespace_id = id AND day <= copy_day
    GROUP BY reporting_month, root
)
SELECT *, reporting_month = max(reporting_month) OVER (PARTITION BY uuid, host_id, namespace_id)
    AS is_latest_data
FROM usage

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
), newest AS (
    SELECT id, root, root_plan FROM copies LEFT JOIN trees USING (id, copy_day)
    WHERE copy_day = (SELECT max(copy_day) FROM copies)
), months AS (
    SELECT date_trunc('month', started_at)::DATE AS report_month, namespace_id,
        is_shared_runner IS TRUE AS is_shared_runner, (visibility_level = 'public') IS TRUE AS is_public,
        coalesce(root, -1) AS ultimate_parent_id, coalesce(root_plan, 'free') AS ultimate_parent_plan,
        count(*) AS build_count,
        sum(date_diff('second', started_at, finished_at))::BIGINT AS duration_seconds
    FROM builds JOIN newest ON newest.id = namespace_id
    ASOF LEFT JOIN namespace_copies AS seen
        ON seen.id = namespace_id AND epoch_us(started_at) >= seen._uploaded_at * 1000000
    WHERE started_at IS NOT NULL AND finished_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(is_shared_runner, if(is_public, 0.5, 1), 0)::DOUBLE AS cost_factor,
    duration_seconds * cost_factor / 60 AS cost_minutes
FROM months

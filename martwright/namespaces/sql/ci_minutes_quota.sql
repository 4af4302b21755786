WITH RECURSIVE builds AS (
    SELECT * FROM ci_builds
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), copies AS (
    SELECT *, strptime(right(_task_instance, 8), '%Y%m%d')::DATE AS copy_day
    FROM namespace_copies
    QUALIFY row_number() OVER (PARTITION BY id, copy_day ORDER BY _uploaded_at DESC) = 1
), month_ends AS (
    SELECT *, date_trunc('month', copy_day)::DATE AS snapshot_month FROM copies
    QUALIFY copy_day = max(copy_day) OVER (PARTITION BY snapshot_month)
), trees AS (
    SELECT snapshot_month, id AS root, id, coalesce(minutes_limit, 400) AS monthly_minutes,
        coalesce(extra_minutes_limit, 0) AS purchased_minutes
    FROM month_ends WHERE parent_id IS NULL
    UNION ALL
    SELECT trees.snapshot_month, root, child.id, monthly_minutes, purchased_minutes
    FROM trees JOIN month_ends AS child
        ON child.parent_id = trees.id AND child.snapshot_month = trees.snapshot_month
)
SELECT snapshot_month, root AS namespace_id,
    coalesce(sum(epoch_us(finished_at) - epoch_us(started_at)) / 60e6, 0) AS minutes_used,
    monthly_minutes, purchased_minutes,
    if(purchased_minutes = 0 OR minutes_used < monthly_minutes, 0, minutes_used - monthly_minutes)
        AS purchased_minutes_used,
    CASE WHEN monthly_minutes = 0 THEN 'Disabled'
        WHEN minutes_used < monthly_minutes THEN 'Under Quota' ELSE 'Over Quota' END AS quota_status
FROM trees LEFT JOIN builds ON builds.namespace_id = trees.id AND is_shared_runner
    AND finished_at > started_at AND date_trunc('month', finished_at) = snapshot_month
GROUP BY snapshot_month, root, monthly_minutes, purchased_minutes

WITH copies AS (
    SELECT *, strptime(right(_task_instance, 8), '%Y%m%d')::DATE AS copy_day
    FROM namespace_copies
    QUALIFY row_number() OVER (PARTITION BY id, copy_day ORDER BY _uploaded_at DESC) = 1
), days AS (
    SELECT copy_day, row_number() OVER (ORDER BY copy_day) AS day_number,
        lead(copy_day) OVER (ORDER BY copy_day) AS next_day
    FROM copies GROUP BY copy_day
), islands AS (
    SELECT *, day_number - row_number() OVER (
        PARTITION BY id, parent_id, plan_name, visibility_level ORDER BY copy_day) AS island
    FROM copies JOIN days USING (copy_day)
)
SELECT id, min(copy_day) AS valid_from, last(next_day ORDER BY copy_day) AS valid_to,
    parent_id, plan_name, visibility_level,
    first(extra_minutes_limit ORDER BY copy_day) AS extra_minutes_limit
FROM islands GROUP BY id, parent_id, plan_name, visibility_level, island

WITH copies AS (
    SELECT *, strptime(right(_task_instance, 8), '%Y%m%d')::DATE AS copy_day
    FROM namespace_copies
    QUALIFY row_number() OVER (PARTITION BY id, copy_day ORDER BY _uploaded_at DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY copy_day)
        - row_number() OVER (PARTITION BY id, plan_name ORDER BY copy_day) AS island
    FROM copies
), periods AS (
    SELECT id, plan_name, min(copy_day) AS valid_from, count(*) AS copy_count
    FROM islands GROUP BY id, plan_name, island
)
SELECT id, (row_number() OVER in_order)::INT AS period_number, plan_name, valid_from,
    lead(valid_from, 1, DATE '2024-02-02') OVER in_order AS valid_to, copy_count,
    lead(valid_from) OVER in_order IS NULL AS is_current
FROM periods WINDOW in_order AS (PARTITION BY id ORDER BY valid_from)

SELECT id, parent_id, namespace_path, visibility_level, plan_name,
    strptime(right(_task_instance, 8), '%Y%m%d')::DATE AS copy_day
FROM namespace_copies
WHERE _task_instance = (
    SELECT _task_instance FROM namespace_copies
    ORDER BY right(_task_instance, 8) DESC, _task_instance DESC LIMIT 1)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _uploaded_at DESC) = 1

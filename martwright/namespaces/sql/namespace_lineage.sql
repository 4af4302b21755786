WITH RECURSIVE newest AS (
    SELECT * FROM namespace_copies
    WHERE right(_task_instance, 8) = (SELECT max(right(_task_instance, 8)) FROM namespace_copies)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _uploaded_at DESC) = 1
), roots AS (
    SELECT id, [namespace_path] AS names, coalesce(plan_name, 'free') AS root_plan, true AS is_valid
    FROM newest WHERE parent_id IS NULL
    UNION
    SELECT parent_id, [], 'free', false FROM newest WHERE parent_id NOT IN (SELECT id FROM newest)
), tree AS (
    SELECT id, [id] AS ids, names, root_plan, is_valid FROM roots
    UNION ALL
    SELECT newest.id, ids || [newest.id], names || [namespace_path], root_plan, true
    FROM tree JOIN newest ON newest.parent_id = tree.id
)
SELECT id AS namespace_id, ids[1] AS ultimate_parent_id,
    array_to_string(ids, ',') AS upstream_lineage, len(ids)::INT AS lineage_depth,
    ids[2] AS level_2_id, coalesce(array_to_string(names, '/'), '') AS full_path,
    root_plan AS ultimate_parent_plan, is_valid AS is_currently_valid
FROM tree

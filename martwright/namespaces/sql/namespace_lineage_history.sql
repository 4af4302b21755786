WITH RECURSIVE copies AS (
    SELECT *, strptime(right(_task_instance, 8), '%Y%m%d')::DATE AS copy_day
    FROM namespace_copies
    QUALIFY row_number() OVER (PARTITION BY id, copy_day ORDER BY _uploaded_at DESC) = 1
), days AS (
    SELECT copy_day, row_number() OVER (ORDER BY copy_day) AS day_number,
        lead(copy_day) OVER (ORDER BY copy_day) AS next_day
    FROM copies GROUP BY copy_day
), trees AS (
    SELECT copy_day, id, [id] AS ids FROM copies WHERE parent_id IS NULL
    UNION ALL
    SELECT copies.copy_day, copies.id, list_append(ids, copies.id)
    FROM trees JOIN copies ON copies.parent_id = trees.id AND copies.copy_day = trees.copy_day
), islands AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY ids ORDER BY copy_day) AS island
    FROM trees JOIN days USING (copy_day)
)
SELECT id AS namespace_id, min(copy_day) AS valid_from,
    last(next_day ORDER BY copy_day) AS valid_to, array_to_string(ids, ',') AS upstream_lineage,
    len(ids)::INT AS lineage_depth, ids[1] AS ultimate_parent_id,
    (row_number() OVER (PARTITION BY id ORDER BY min(copy_day)))::INT AS sequence_number,
    valid_to IS NULL AS is_current
FROM islands GROUP BY id, ids, island

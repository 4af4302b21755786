WITH versions AS (
    SELECT * EXCLUDE (_uploaded_at, _task_instance),
        epoch_ms(min(_uploaded_at) * 1000) AS valid_from,
        epoch_ms(max(_uploaded_at) * 1000) AS last_seen_at
    FROM namespace_copies GROUP BY ALL
), newest AS (
    SELECT * FROM namespace_copies
    WHERE right(_task_instance, 8) = (SELECT max(right(_task_instance, 8)) FROM namespace_copies)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _uploaded_at DESC) = 1
), ended AS (
    SELECT *, coalesce(
        lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) - INTERVAL 1 MILLISECOND,
        if(id IN (SELECT id FROM newest), NULL, max(last_seen_at) OVER (PARTITION BY id))
    ) AS valid_to
    FROM versions
)
SELECT id, valid_from, valid_to, last_seen_at, valid_to IS NULL AS is_currently_valid,
    parent_id, plan_name, visibility_level
FROM ended

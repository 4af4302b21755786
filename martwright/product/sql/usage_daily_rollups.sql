WITH builds AS (
    SELECT * FROM ci_builds
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), notes AS (
    SELECT DISTINCT * FROM issue_notes
), conformed AS (
    SELECT 'build_created' AS event_name, created_at, user_id, namespace_id FROM builds
    UNION ALL
    SELECT 'note_created', created_at, author_id, namespace_id FROM notes WHERE NOT is_system
), grains AS (
    SELECT 'user' AS grain, user_id AS entity_id, * FROM conformed
    UNION ALL SELECT 'namespace', namespace_id, * FROM conformed
    UNION ALL SELECT 'instance', 0, * FROM conformed
)
SELECT grain, created_at::DATE AS event_date, event_name, entity_id, count(*) AS event_count,
    count(DISTINCT user_id) AS user_count, count(DISTINCT namespace_id) AS namespace_count
FROM grains WHERE created_at IS NOT NULL AND entity_id IS NOT NULL GROUP BY ALL

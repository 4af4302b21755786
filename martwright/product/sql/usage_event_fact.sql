WITH builds AS (
    SELECT * FROM ci_builds
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), users AS (
    SELECT * FROM app_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), notes AS (
    SELECT DISTINCT * FROM issue_notes
), conformed(event_name, source_id, event_at, user_id, namespace_id) AS (
    SELECT 'build_created', id, created_at, user_id, namespace_id FROM builds
    UNION ALL
    SELECT 'note_created', id, created_at, author_id, namespace_id FROM notes WHERE NOT is_system
)
SELECT conformed.*, (event_at::DATE - users.created_at::DATE)::INT AS days_since_user_creation,
    coalesce(plan_name, 'free') AS plan_at_event,
    plan_at_event IN ('premium', 'ultimate') AS plan_was_paid
FROM conformed
ASOF LEFT JOIN namespace_copies AS copies
    ON copies.id = namespace_id AND event_at >= epoch_ms(copies._uploaded_at * 1000)
LEFT JOIN users ON users.id = user_id
WHERE event_at >= DATE '2022-02-01'
    AND (user_state IN ('blocked', 'banned') OR days_since_user_creation < 0) IS NOT TRUE

WITH builds AS (
    SELECT * FROM ci_builds
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), notes AS (
    SELECT DISTINCT * FROM issue_notes
), dates AS (
    SELECT monday::DATE AS ping_date
    FROM generate_series(DATE '2023-02-06', DATE '2024-01-29', INTERVAL 7 DAY) AS weeks(monday)
), counters AS (
    SELECT ping_date, namespace_id, 'builds_28d' AS counter_name, count(*) AS counter_value
    FROM dates JOIN builds ON created_at BETWEEN ping_date - 28 AND ping_date GROUP BY ALL
    UNION ALL
    SELECT ping_date, namespace_id, 'build_users_28d', count(DISTINCT user_id)
    FROM dates JOIN builds ON created_at BETWEEN ping_date - 28 AND ping_date GROUP BY ALL
    UNION ALL
    SELECT ping_date, namespace_id, 'notes_28d', count(*) FILTER (NOT is_system)
    FROM dates JOIN notes ON created_at BETWEEN ping_date - 28 AND ping_date GROUP BY ALL
    UNION ALL
    SELECT ping_date, namespace_id, 'builds_all_time', count(*)
    FROM dates JOIN builds ON created_at <= ping_date GROUP BY ALL
)
SELECT * FROM counters WHERE namespace_id IS NOT NULL AND counter_value > 0

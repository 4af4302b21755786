WITH builds AS (
    SELECT * FROM ci_builds
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), notes AS (
    SELECT DISTINCT * FROM issue_notes
), owners(noteable_type, stage, team) AS (VALUES
    ('Issue', 'plan', 'tracking'),
    ('Epic', 'plan', 'portfolio'),
    ('MergeRequest', 'create', 'review')
), conformed AS (
    SELECT 'verify' AS stage, 'runner' AS team, user_id, namespace_id, created_at FROM builds
    UNION ALL
    SELECT stage, team, author_id, namespace_id, created_at
    FROM notes JOIN owners USING (noteable_type) WHERE NOT is_system
), counted AS (
    SELECT *, date_trunc('month', created_at)::DATE AS event_month,
        max(created_at) OVER (PARTITION BY namespace_id, event_month) AS last_event_at
    FROM conformed
    WHERE user_id IS NOT NULL AND namespace_id IS NOT NULL
        AND created_at >= last_day(created_at) - 27
), planned AS (
    SELECT counted.*, if(plan_name IN ('premium', 'ultimate'), 'paid', 'free') AS plan_group
    FROM counted ASOF LEFT JOIN namespace_copies
        ON id = namespace_id AND last_event_at >= epoch_ms(_uploaded_at * 1000)
)
SELECT event_month, metric_name, user_group, count(*) AS event_count,
    count(DISTINCT user_id) AS user_count, count(DISTINCT namespace_id) AS namespace_count
FROM planned, unnest(['group:' || team, 'stage:' || stage, 'all']) AS metrics(metric_name),
    unnest(['total', plan_group]) AS user_groups(user_group)
GROUP BY ALL

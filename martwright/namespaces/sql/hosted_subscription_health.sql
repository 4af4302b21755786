WITH RECURSIVE builds AS (
    SELECT * FROM ci_builds
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), activity AS (
    SELECT true AS is_build, namespace_id, user_id, created_at FROM builds
    UNION ALL
    SELECT false, namespace_id, NULL, created_at
    FROM (SELECT DISTINCT * FROM issue_notes WHERE NOT is_system)
), last_seen AS (
    SELECT id, arg_max_null(parent_id, _uploaded_at) AS parent_id FROM namespace_copies GROUP BY id
), chains AS (
    SELECT id, [id] AS chain FROM last_seen WHERE parent_id IS NULL
    UNION ALL
    SELECT last_seen.id, chain || [last_seen.id] FROM chains JOIN last_seen ON parent_id = chains.id
), covered AS (
    SELECT activity.*, unnest(coalesce(chain, [namespace_id])) AS covered_by
    FROM activity LEFT JOIN chains ON id = namespace_id
), subscriptions AS (
    SELECT first_day::DATE AS snapshot_month, subscription_name, namespace_id AS namespace,
        account_id, date_trunc('week', last_day(first_day))::DATE AS reported_on
    FROM subscription_charges
    JOIN (
        SELECT unnest(range(date_trunc('month', min(created_at)), DATE '2024-02-01', INTERVAL 1 MONTH))
        FROM activity
    ) AS months(first_day) ON first_day >= term_start_date AND first_day < term_end_date
    WHERE subscription_status <> 'Draft' AND rate_plan_name ILIKE '%saas%'
    QUALIFY row_number() OVER (PARTITION BY first_day, subscription_name
        ORDER BY subscription_version DESC, charge_id DESC) = 1
)
SELECT snapshot_month, subscription_name, namespace AS namespace_id, account_id,
    count(*) FILTER (is_build AND created_at >= reported_on - 28) AS builds_28d,
    count(DISTINCT user_id) FILTER (created_at >= reported_on - 28) AS build_users_28d,
    count(*) FILTER (NOT is_build AND created_at >= reported_on - 28) AS notes_28d,
    count(*) FILTER (is_build) AS builds_all_time
FROM subscriptions LEFT JOIN covered ON covered_by = namespace AND created_at <= reported_on
WHERE namespace IS NOT NULL
GROUP BY snapshot_month, subscription_name, namespace, account_id

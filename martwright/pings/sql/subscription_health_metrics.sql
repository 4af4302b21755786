WITH in_force AS (
    SELECT * FROM subscription_charges WHERE subscription_status IN ('Active', 'Cancelled')
), licensed AS (
    SELECT subscription_name, first_day::DATE AS snapshot_month,
        sum(coalesce(quantity, 0))::BIGINT AS licensed_seats,
        list(license_md5) AS md5s, list(license_sha256) AS sha256s
    FROM in_force
    JOIN range(DATE '2023-02-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS months(first_day)
        ON effective_start_date <= first_day AND (effective_end_date > first_day) IS NOT FALSE
    WHERE charge_type = 'Recurring' AND license_md5 IS NOT NULL GROUP BY 1, 2
), pings AS (
    SELECT *, [if(json_type(found) = 'UBIGINT', try_cast(found AS BIGINT), NULL)
        FOR found IN json_extract(CASE WHEN json_valid(payload) THEN payload END, [
            '$.counts.ci_builds', '$.counts.issues', '$.usage_by_stage_monthly.manage.events',
            '$.license_billable_users', '$.license_user_count', '$.active_user_count'])] AS counters
    FROM usage_pings
)
SELECT subscription_name, snapshot_month, licensed_seats, id AS ping_id, counters[1] AS builds,
    counters[2] AS issues, counters[3] AS monthly_users, counters[4] AS billable_users,
    CASE WHEN billable_users IS NULL THEN NULL WHEN coalesce(counters[5], licensed_seats) = 0 THEN 0
        ELSE billable_users / coalesce(counters[5], licensed_seats) END AS license_utilization
FROM licensed LEFT JOIN pings ON date_trunc('month', created_at) = snapshot_month
    AND (list_contains(md5s, license_md5) OR list_contains(sha256s, license_sha256))
QUALIFY row_number() OVER (PARTITION BY subscription_name, snapshot_month
    ORDER BY counters[6] DESC NULLS LAST, created_at DESC, id DESC) = 1

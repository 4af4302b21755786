WITH monthly_pings AS (
    SELECT *, date_trunc('month', created_at)::DATE AS ping_month,
        CASE WHEN json_valid(payload) THEN payload END AS document
    FROM usage_pings
    WHERE uuid IS NOT NULL AND host_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uuid, host_id, ping_month ORDER BY created_at DESC, id DESC) = 1
), in_force AS (
    SELECT * FROM subscription_charges WHERE subscription_status IN ('Active', 'Cancelled')
), covering AS (
    SELECT in_force.*, first_day::DATE AS ping_month
    FROM in_force, unnest(range(date_trunc('month', effective_start_date), DATE '2024-02-01',
        INTERVAL 1 MONTH)) AS months(first_day)
    WHERE charge_type = 'Recurring' AND license_md5 IS NOT NULL
        AND effective_start_date <= first_day AND (effective_end_date > first_day) IS NOT FALSE
        AND (last_day(first_day) >= (SELECT min(created_at)::DATE FROM usage_pings)) IS NOT FALSE
), paying AS (
    SELECT ping_month, subscription_name, sum(coalesce(quantity, 0))::BIGINT AS licensed_seats
    FROM covering GROUP BY ALL
), owned AS (
    SELECT ping_month, uuid, host_id, app_version, document->'$.active_user_count' AS users,
        min(subscription_name) AS subscription_name
    FROM monthly_pings AS pings JOIN covering USING (ping_month)
    WHERE pings.license_md5 = covering.license_md5 OR pings.license_sha256 = covering.license_sha256
    GROUP BY ALL
)
SELECT ping_month, subscription_name, uuid, host_id, app_version,
    if(json_type(users) = 'UBIGINT', try_cast(users AS BIGINT), NULL) AS active_users, licensed_seats
FROM paying LEFT JOIN owned USING (ping_month, subscription_name)

WITH charges AS (
    SELECT * FROM subscription_charges
    WHERE subscription_status IN ('Active', 'Cancelled') AND charge_type = 'Recurring'
        AND coalesce(license_md5, license_sha256) IS NOT NULL
), covered AS (
    SELECT subscription_name, first_day::DATE AS charged_month,
        sum(coalesce(quantity, 0))::BIGINT AS licensed_seats, sum(coalesce(mrr, 0)) AS mrr
    FROM charges, unnest(range(date_trunc('month', effective_start_date), DATE '2024-02-01',
        INTERVAL 1 MONTH)) AS months(first_day)
    WHERE (first_day <= effective_end_date) IS NOT FALSE
    GROUP BY ALL
), pings AS (
    SELECT *, date_trunc('month', created_at)::DATE AS ping_month,
        (CASE WHEN json_valid(payload) THEN payload END)->'$.active_user_count' AS users
    FROM usage_pings
    WHERE uuid IS NOT NULL AND host_id IS NOT NULL AND created_at < DATE '2024-02-01'
    QUALIFY row_number() OVER (
        PARTITION BY uuid, host_id, ping_month ORDER BY created_at DESC, id DESC) = 1
), owned AS (
    SELECT uuid, host_id, ping_month, min(subscription_name) AS subscription_name, id AS ping_id,
        edition, if(json_type(users) = 'UBIGINT', try_cast(users AS BIGINT), NULL) AS instance_user_count
    FROM pings JOIN charges
        ON pings.license_md5 = charges.license_md5 OR pings.license_sha256 = charges.license_sha256
    GROUP BY ALL
)
SELECT owned.*, charged_month, licensed_seats, mrr, 12 * mrr AS arr
FROM owned JOIN covered USING (subscription_name)
WINDOW months AS (PARTITION BY ping_id)
QUALIFY charged_month = max(charged_month) OVER months
    AND NOT bool_or(charged_month = ping_month) OVER months

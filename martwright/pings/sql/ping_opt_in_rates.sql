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
    SELECT in_force.*, first_day::DATE AS ping_month,
        list_position(['Starter', 'Premium', 'Ultimate'], product_tier) AS tier_rank
    FROM in_force, unnest(range(date_trunc('month', effective_start_date), DATE '2024-02-01',
        INTERVAL 1 MONTH)) AS months(first_day)
    WHERE charge_type = 'Recurring' AND license_md5 IS NOT NULL
        AND effective_start_date <= first_day AND (effective_end_date > first_day) IS NOT FALSE
        AND (last_day(first_day) >= (SELECT min(created_at)::DATE FROM usage_pings)) IS NOT FALSE
), paying AS (
    SELECT ping_month, subscription_name, sum(coalesce(quantity, 0)) AS seats,
        coalesce(arg_max(product_tier, tier_rank), 'Other') AS tier
    FROM covering GROUP BY ALL
), owned AS (
    SELECT pings.id, ping_month, min(subscription_name) AS subscription_name
    FROM monthly_pings AS pings JOIN covering USING (ping_month)
    WHERE pings.license_md5 = covering.license_md5 OR pings.license_sha256 = covering.license_sha256
    GROUP BY 1, 2
), senders AS (
    SELECT ping_month, subscription_name, count(*) AS installations FROM owned GROUP BY ALL
)
SELECT ping_month, tier AS product_tier, count(*) AS paying_subscriptions,
    count(installations) AS reporting_subscriptions, sum(seats)::BIGINT AS paying_seats,
    sum(if(installations > 0, seats, 0))::BIGINT AS reporting_seats,
    sum(coalesce(installations, 0))::BIGINT AS reporting_installations,
    reporting_subscriptions / paying_subscriptions AS opt_in_share
FROM paying LEFT JOIN senders USING (ping_month, subscription_name) GROUP BY 1, 2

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
    SELECT * FROM in_force JOIN (SELECT DISTINCT ping_month FROM monthly_pings)
        ON effective_start_date <= ping_month AND (effective_end_date > ping_month) IS NOT FALSE
    WHERE charge_type = 'Recurring' AND license_md5 IS NOT NULL AND ping_month < DATE '2024-02-01'
), paying AS (
    SELECT ping_month, subscription_name, grain,
        if(grain = 'seats', sum(coalesce(quantity, 0)), 1) AS weight,
        sum(weight) OVER (PARTITION BY ping_month, grain) AS fleet
    FROM covering, unnest(['subscriptions', 'seats']) AS grains(grain) GROUP BY 1, 2, 3
), owned AS (
    SELECT pings.id AS ping_id, ping_month, document, min(subscription_name) AS subscription_name
    FROM monthly_pings AS pings JOIN covering USING (ping_month)
    WHERE pings.license_md5 = covering.license_md5 OR pings.license_sha256 = covering.license_sha256
    GROUP BY 1, 2, 3
), reported AS (
    SELECT ping_month, subscription_name, replace(fullkey[3:], '"', '') AS metrics_path,
        sum(try_cast(atom AS BIGINT)) AS used
    FROM owned, json_tree(document)
    WHERE type = 'UBIGINT' AND starts_with(metrics_path, 'usage_by_stage_monthly.')
        AND NOT contains(fullkey, '[')
    GROUP BY ALL
)
SELECT ping_month, metrics_path, grain, sum(used)::BIGINT AS recorded_usage,
    sum(weight)::BIGINT AS reporting_count,
    (fleet - reporting_count)::BIGINT AS not_reporting_count,
    if(fleet = 0, 0, reporting_count / fleet) AS reporting_share,
    if(reporting_share = 0, recorded_usage, sign(reporting_share)
        * ((2 * recorded_usage * abs(fleet) + abs(reporting_count)) // (2 * abs(reporting_count)))
    )::BIGINT AS total_with_estimate
FROM reported JOIN paying USING (ping_month, subscription_name)
GROUP BY ping_month, metrics_path, grain, fleet

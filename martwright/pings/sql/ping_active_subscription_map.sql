WITH RECURSIVE in_force AS (
    SELECT * FROM subscription_charges WHERE subscription_status IN ('Active', 'Cancelled')
), lives AS (
    SELECT subscription_name AS reached, min(effective_start_date) AS live_from,
        max(term_end_date) AS live_until
    FROM in_force GROUP BY 1
), links AS (
    SELECT DISTINCT subscription_name, unnest(string_split(renewal_names, ' || ')) AS renewal
    FROM in_force
), walks AS (
    SELECT reached AS origin, reached, [reached] AS visited FROM lives
    UNION ALL
    SELECT origin, renewal, list_append(visited, renewal)
    FROM walks JOIN links ON subscription_name = reached WHERE NOT list_contains(visited, renewal)
), licensed AS (
    SELECT id AS ping_id, pings.created_at::DATE AS sent_on,
        min(subscription_name) AS licensed_subscription
    FROM usage_pings AS pings JOIN in_force AS charges
        ON pings.license_md5 = charges.license_md5 OR pings.license_sha256 = charges.license_sha256
    GROUP BY ALL
)
SELECT ping_id, licensed_subscription, reached AS active_subscription,
    (len(visited) - 1)::INT AS hops
FROM licensed LEFT JOIN (walks JOIN lives USING (reached))
    ON origin = licensed_subscription AND live_from <= sent_on AND sent_on < live_until
QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY hops, reached) = 1

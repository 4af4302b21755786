WITH owned AS (
    SELECT DISTINCT account_id, id AS ping_id, pings.created_at,
        date_trunc('month', pings.created_at)::DATE AS ping_month,
        CASE WHEN json_valid(payload) THEN payload END AS document
    FROM usage_pings AS pings JOIN subscription_charges AS charges
        ON pings.license_md5 = charges.license_md5 OR pings.license_sha256 = charges.license_sha256
    WHERE account_id IS NOT NULL
), metrics AS (
    SELECT account_id, ping_month, replace(split_part(fullkey, '.', 3), '"', '') AS stage,
        try_cast(atom AS BIGINT) AS used
    FROM owned, json_tree(document)
    WHERE type = 'UBIGINT' AND used > 0 AND NOT contains(fullkey, '[')
        AND regexp_matches(fullkey, '^\$\."?usage_by_stage_monthly"?\.[^.]*\.')
    QUALIFY row_number() OVER (
        PARTITION BY account_id, ping_month, fullkey ORDER BY created_at DESC, ping_id DESC) = 1
)
SELECT account_id, ping_month, count(DISTINCT stage) AS stage_count,
    count(*) FILTER (stage = 'create') AS create_features,
    sum(if(stage = 'create', used, 0))::BIGINT AS create_usage,
    count(*) FILTER (stage = 'plan') AS plan_features,
    sum(if(stage = 'plan', used, 0))::BIGINT AS plan_usage,
    count(*) FILTER (stage = 'verify') AS verify_features,
    sum(if(stage = 'verify', used, 0))::BIGINT AS verify_usage,
    count(*) FILTER (stage = 'secure') AS secure_features,
    sum(if(stage = 'secure', used, 0))::BIGINT AS secure_usage
FROM metrics GROUP BY 1, 2

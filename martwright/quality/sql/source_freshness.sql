WITH loads(table_name, times) AS (
    SELECT 'web_events', list(uploaded_at) FROM web_events
    UNION ALL SELECT 'usage_pings', list(created_at) FROM usage_pings
    UNION ALL SELECT 'ci_builds', list(epoch_ms(_uploaded_at * 1000)) FROM ci_builds
    UNION ALL SELECT 'namespace_copies', list(epoch_ms(_uploaded_at * 1000)) FROM namespace_copies
    UNION ALL SELECT 'crm_accounts', list(system_modstamp) FROM crm_accounts
    UNION ALL SELECT 'opportunity_versions', list(system_modstamp) FROM opportunity_versions
    UNION ALL SELECT 'subscription_charges', list(created_at) FROM subscription_charges
    UNION ALL SELECT 'cloud_billing', list(exported_at) FROM cloud_billing
), latest AS (
    SELECT *, list_max(times) AS loaded_at FROM loads
)
SELECT table_name, loaded_at,
    floor(epoch(TIMESTAMP '2024-02-01 06:00:00' - loaded_at))::BIGINT AS age_seconds,
    CASE WHEN age_seconds IS NULL OR age_seconds > 3600 * if(table_name = 'usage_pings', 48, 24)
            THEN 'error'
        WHEN age_seconds > 3600 * if(table_name = 'usage_pings', 24, 8) THEN 'warn'
        ELSE 'pass' END AS status,
    coalesce(len([t FOR t IN times IF t::DATE = loaded_at::DATE]), 0) AS rows_on_last_day
FROM latest

WITH loads(table_name, moment) AS (
    SELECT 'web_events', uploaded_at FROM web_events
    UNION ALL SELECT 'usage_pings', created_at FROM usage_pings
    UNION ALL SELECT 'ci_builds', epoch_ms(_uploaded_at * 1000) FROM ci_builds
    UNION ALL SELECT 'namespace_copies', epoch_ms(_uploaded_at * 1000) FROM namespace_copies
    UNION ALL SELECT 'crm_accounts', system_modstamp FROM crm_accounts
    UNION ALL SELECT 'opportunity_versions', system_modstamp FROM opportunity_versions
    UNION ALL SELECT 'subscription_charges', created_at FROM subscription_charges
    UNION ALL SELECT 'cloud_billing', exported_at FROM cloud_billing
)
SELECT table_name, moment::DATE AS load_date, count(*) AS row_count, max(moment) AS loaded_at,
    (load_date - lag(load_date) OVER (PARTITION BY table_name ORDER BY load_date))::INT
        AS days_since_previous
FROM loads GROUP BY 1, 2

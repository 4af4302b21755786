WITH verdicts(test_name, fails) AS (
    SELECT 'app_id_not_null', app_id IS NULL FROM web_events
    UNION ALL SELECT 'event_id_unique', count(*) OVER (PARTITION BY event_id) > 1 FROM web_events
    UNION ALL SELECT 'build_version_unique', count(*) OVER (PARTITION BY id, updated_at) > 1
    FROM ci_builds
    UNION ALL SELECT 'segment_accepted', sales_segment NOT IN ('SMB', 'Mid-Market', 'Large', 'PubSec')
    FROM crm_accounts
    UNION ALL SELECT 'charge_account_exists',
        account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM crm_accounts)
    FROM subscription_charges
    UNION ALL SELECT 'build_user_exists',
        user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users)
    FROM ci_builds
    UNION ALL SELECT 'build_ends_after_start', finished_at < started_at FROM ci_builds
    UNION ALL SELECT 'mrr_at_least_one', count(mrr) OVER () = 0 FROM subscription_charges
), tests(test_name) AS (VALUES
    ('app_id_not_null'), ('event_id_unique'), ('build_version_unique'), ('segment_accepted'),
    ('charge_account_exists'), ('build_user_exists'), ('build_ends_after_start'),
    ('mrr_at_least_one')
)
SELECT test_name, count(verdicts.test_name) AS processed_count,
    count(*) FILTER (fails) AS failed_count,
    100 * (processed_count - failed_count) / nullif(processed_count, 0) AS percent_passed,
    (percent_passed > 50) IS TRUE AS is_pass
FROM tests LEFT JOIN verdicts USING (test_name) GROUP BY test_name

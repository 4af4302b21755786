WITH trusted AS (
    SELECT *, try_strptime(derived_tstamp, '%Y-%m-%d %H:%M:%S.%g') AS event_at
    FROM web_events
    QUALIFY count(*) OVER (PARTITION BY event_id) = 1
        AND derived_tstamp LIKE '____-__-__ __:__:__.___' AND year(event_at) > 1970
), rules(rule_name, stage_name, pattern) AS (VALUES
    ('review_viewed', 'create', '(/[^/]+){2,}/merge_requests/[0-9]+'),
    ('files_viewed', 'create', '(/[^/]+){2,}/tree/.*'),
    ('issue_viewed', 'plan', '(/[^/]+){2,}/issues(/[0-9]+)?'),
    ('job_viewed', 'verify', '(/[^/]+){2,}/jobs/[0-9]+'),
    ('item_viewed', 'manage', '.*/[0-9]+'),
    ('settings_viewed', 'manage', '.*/settings/.*')
)
SELECT event_id, rule_name, stage_name, event_at::DATE AS event_date, domain_userid, page_urlpath
FROM trusted JOIN rules ON regexp_full_match(page_urlpath, pattern)
WHERE event_type = 'page_view'
    AND NOT (rule_name = 'settings_viewed' AND regexp_full_match(page_urlpath, '.*/tree/.*'))

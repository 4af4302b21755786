WITH cells AS (
    SELECT 'app_users' AS table_name, name, value FROM (UNPIVOT app_users
        ON username, full_name, email, notification_email, job_title, user_state, last_sign_in_ip)
    UNION ALL SELECT 'crm_accounts', name, value FROM (UNPIVOT crm_accounts
        ON account_id, account_name, ultimate_parent_account_id, master_record_id, sales_segment,
            geo, industry, web_domain, account_notes)
    UNION ALL SELECT 'usage_pings', name, value FROM (UNPIVOT usage_pings
        ON uuid, source_ip, app_version, edition, license_md5, license_sha256, payload)
    UNION ALL SELECT 'issue_notes', name, value FROM (UNPIVOT issue_notes ON noteable_type, note_text)
), patterns(finding, pattern) AS (VALUES
    ('email', '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+\.[A-Za-z]+'),
    ('ip_address', '([0-9]{1,3}\.){3}[0-9]{1,3}')
)
SELECT table_name, name AS column_name, finding,
    count(*) FILTER (regexp_full_match(trim(value, ' '), pattern)) AS match_count,
    count(*) AS non_null_count, match_count / non_null_count AS match_share
FROM cells, patterns GROUP BY 1, 2, 3 HAVING match_count > 0

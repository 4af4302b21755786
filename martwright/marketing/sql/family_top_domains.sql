WITH users AS (
    SELECT * FROM app_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), domains AS (
    SELECT ultimate_parent_account_id AS parent_id, lower(trim(web_domain, ' ')) AS email_domain,
        min(account_id) AS account_id, count(DISTINCT id) AS user_count
    FROM crm_accounts JOIN users ON contains(email, '@')
        AND lower(trim(web_domain, ' ')) = lower(trim(string_split(email, '@')[-1], ' '))
    WHERE NOT is_deleted AND parent_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, (row_number() OVER (
    PARTITION BY parent_id ORDER BY user_count DESC, email_domain))::INT AS domain_rank
FROM domains
WHERE email_domain NOT IN ('postbox.example', 'inbox.example') AND email_domain NOT LIKE '%freemail.%'
QUALIFY domain_rank <= 3

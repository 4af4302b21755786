WITH users AS (
    SELECT * FROM app_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), contacts AS (
    SELECT *, lower(trim(coalesce(notification_email, email), ' ')) AS contact_email,
        string_split(contact_email, '@') AS parts, lower(job_title) AS title,
        CASE WHEN id IN (SELECT owner_id FROM namespace_copies WHERE plan_name = 'free') THEN 1
            WHEN id IN (
                SELECT owner_id FROM namespace_copies WHERE plan_name IN ('premium', 'ultimate')
            ) THEN 2 ELSE 3 END AS precedence
    FROM users
)
SELECT contact_email, id AS user_id, ['Free Owner', 'Paid Owner', 'Member'][precedence] AS audience,
    if(parts[2] IN ('postbox.example', 'inbox.example') OR contains(parts[2], 'freemail.'),
        'Personal email domain', 'Business email domain') AS domain_type,
    CASE WHEN list_has_any(regexp_split_to_array(title, '[ ,]'), ['cio', 'cto', 'cfo'])
            OR title LIKE '%vp%engineer%' THEN 'IT Decision Maker'
        WHEN title LIKE '%engineer%manager%' THEN 'IT Manager'
        WHEN title LIKE '%engineer%' OR title LIKE '%developer%' THEN 'IT Individual Contributor'
    END AS it_role
FROM contacts WHERE len(parts) = 2 AND NOT regexp_matches(parts[1], '[-+~]|admin|test')
QUALIFY row_number() OVER (
    PARTITION BY contact_email ORDER BY precedence, user_state NULLS LAST, id) = 1

WITH users AS (
    SELECT * FROM app_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
)
SELECT id, sha256(trim(lower(username || 'name-salt'), ' ')) AS username_hash,
    sha256(trim(lower(full_name || 'name-salt'), ' ')) AS full_name_hash,
    sha256(trim(lower(email || 'email-salt'), ' ')) AS email_hash,
    sha256(trim(lower(notification_email || 'email-salt'), ' ')) AS notification_email_hash,
    sha256(trim(lower(last_sign_in_ip || 'ip-salt'), ' ')) AS last_sign_in_ip_hash,
    user_state, created_at
FROM users

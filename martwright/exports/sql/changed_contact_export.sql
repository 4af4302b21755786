WITH contacts AS (
    SELECT built_at, id, nullif(email, '') AS email, nullif(full_name, '') AS full_name,
        nullif(job_title, '') AS job_title, nullif(user_state, '') AS user_state
    FROM (VALUES (DATE '2024-01-01'), (DATE '2024-02-01')) AS builds(built_at)
    JOIN app_users ON _uploaded_at <= epoch(built_at)
    QUALIFY row_number() OVER (
        PARTITION BY built_at, id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), changed AS (
    SELECT * EXCLUDE (built_at) FROM contacts WHERE built_at = DATE '2024-02-01'
    EXCEPT
    SELECT * EXCLUDE (built_at) FROM contacts WHERE built_at = DATE '2024-01-01'
)
SELECT *, TIMESTAMP '2024-02-01' AS last_changed FROM changed

WITH users AS (
    SELECT * FROM app_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), periods AS (
    SELECT id, created_at::DATE AS signed_up_on,
        date_diff('month', created_at::DATE, last_activity_on)::INT AS period_number
    FROM users WHERE user_state IS DISTINCT FROM 'blocked' AND period_number >= 0
)
SELECT date_trunc('month', signed_up_on)::DATE AS cohort_month, active.period_number,
    count(DISTINCT active.id) AS active_count, count(DISTINCT base.id) AS base_count,
    active_count / base_count AS retention
FROM periods AS active JOIN periods AS base USING (signed_up_on)
WHERE base.period_number = 0 GROUP BY 1, 2

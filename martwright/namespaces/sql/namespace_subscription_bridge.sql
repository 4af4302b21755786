WITH copies AS (
    SELECT *, strptime(right(_task_instance, 8), '%Y%m%d')::DATE AS copy_day
    FROM namespace_copies
    QUALIFY row_number() OVER (PARTITION BY id, copy_day ORDER BY _uploaded_at DESC) = 1
), months AS (
    SELECT first_day::DATE AS snapshot_month
    FROM range(DATE '2023-02-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS spine(first_day)
), namespaces AS (
    SELECT snapshot_month, id AS namespace_id,
        coalesce(plan_name IN ('premium', 'ultimate'), false) AS is_paid
    FROM copies JOIN months ON snapshot_month = date_trunc('month', copy_day)
    QUALIFY copy_day = max(copy_day) OVER (PARTITION BY snapshot_month)
), subscriptions AS (
    SELECT * FROM subscription_charges
    JOIN months ON snapshot_month >= term_start_date AND snapshot_month < term_end_date
    WHERE subscription_status <> 'Draft' AND rate_plan_name ILIKE '%saas%'
    QUALIFY row_number() OVER (PARTITION BY snapshot_month, subscription_name
        ORDER BY subscription_version DESC, charge_id DESC) = 1
)
SELECT snapshot_month, subscription_name, namespace_id, subscription_version,
    CASE WHEN subscription_name IS NULL THEN 'Paid Namespace Missing Subscription'
        WHEN namespace_id IS NULL THEN 'Missing Namespace Assignment'
        WHEN is_paid IS NULL THEN 'Namespace Not Found'
        WHEN crm_accounts.account_id IS NULL THEN 'Account Not Found'
        WHEN NOT is_paid THEN 'Namespace Not Paid' ELSE 'Paid All Matching' END AS match_status
FROM subscriptions
FULL JOIN namespaces USING (snapshot_month, namespace_id)
LEFT JOIN crm_accounts ON crm_accounts.account_id = subscriptions.account_id
WHERE subscription_name IS NOT NULL OR is_paid

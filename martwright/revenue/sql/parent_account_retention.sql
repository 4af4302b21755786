WITH counted AS (
    SELECT *, unnest(range(
        date_trunc('month', effective_start_date),
        least(date_trunc('month', effective_end_date), DATE '2024-02-01'),
        INTERVAL 1 MONTH))::DATE AS arr_month
    FROM subscription_charges
    WHERE subscription_status IN ('Active', 'Cancelled') AND charge_type = 'Recurring' AND mrr <> 0
), families AS (
    SELECT *, ultimate_parent_account_id AS parent_id,
        date_trunc('month', term_end_date)::DATE AS renewal
    FROM counted JOIN crm_accounts USING (account_id)
), monthly AS (
    SELECT parent_id, arr_month, 12 * sum(mrr) AS arr, sum(coalesce(quantity, 0)) AS seats
    FROM families GROUP BY ALL
), renewals AS (
    SELECT parent_id, min(renewal) FILTER (renewal >= DATE '2024-02-01') AS next_renewal_month,
        max(renewal) FILTER (renewal < DATE '2024-02-01') AS last_renewal_month
    FROM families GROUP BY parent_id
)
SELECT base.parent_id, (base.arr_month + INTERVAL 12 MONTH)::DATE AS retention_month,
    base.arr AS prior_year_arr, coalesce(later.arr, 0) AS net_retention_arr,
    if(later.arr > 0, least(later.arr, base.arr), 0) AS gross_retention_arr,
    (coalesce(later.seats, 0) - base.seats)::BIGINT AS seat_change,
    CASE WHEN net_retention_arr = 0 AND base.arr > 0 THEN 'Cancelled'
        WHEN net_retention_arr > 0 AND net_retention_arr < base.arr THEN 'Downgraded'
        WHEN net_retention_arr > base.arr THEN 'Upgraded'
        WHEN net_retention_arr = base.arr THEN 'Maintained' ELSE 'Other' END AS retention_type,
    next_renewal_month, last_renewal_month
FROM monthly AS base
JOIN renewals USING (parent_id)
LEFT JOIN monthly AS later
    ON later.parent_id = base.parent_id AND later.arr_month = base.arr_month + INTERVAL 12 MONTH
WHERE base.arr_month <= DATE '2023-01-01'

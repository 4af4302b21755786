WITH counted AS (
    SELECT *, unnest(range(
        date_trunc('month', effective_start_date),
        least(date_trunc('month', effective_end_date), DATE '2024-02-01'),
        INTERVAL 1 MONTH))::DATE AS arr_month
    FROM subscription_charges
    WHERE subscription_status IN ('Active', 'Cancelled') AND charge_type = 'Recurring' AND mrr <> 0
), monthly AS (
    SELECT ultimate_parent_account_id AS parent_id, arr_month,
        12 * sum(mrr) AS arr, sum(quantity)::BIGINT AS seats
    FROM counted JOIN crm_accounts USING (account_id)
    WHERE ultimate_parent_account_id IS NOT NULL
    GROUP BY ALL
), spine AS (
    SELECT parent_id, unnest(generate_series(min(arr_month),
        least(max(arr_month) + INTERVAL 1 MONTH, DATE '2024-01-01'),
        INTERVAL 1 MONTH))::DATE AS arr_month
    FROM monthly GROUP BY parent_id
)
SELECT parent_id, arr_month,
    coalesce(lag(arr) OVER series, 0) AS beg_arr, coalesce(arr, 0) AS end_arr,
    coalesce(lag(seats) OVER series, 0) AS beg_quantity, coalesce(seats, 0) AS end_quantity,
    CASE WHEN row_number() OVER series = 1 THEN 'New'
        WHEN end_arr = 0 AND beg_arr > 0 THEN 'Churn'
        WHEN end_arr > 0 AND end_arr < beg_arr THEN 'Contraction'
        WHEN end_arr > beg_arr THEN 'Expansion'
        WHEN end_arr = beg_arr THEN 'No Impact' END AS change_type
FROM spine LEFT JOIN monthly USING (parent_id, arr_month)
WINDOW series AS (PARTITION BY parent_id ORDER BY arr_month)

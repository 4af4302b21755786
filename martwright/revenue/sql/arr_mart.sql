WITH counted AS (
    SELECT *, unnest(range(
        date_trunc('month', effective_start_date),
        least(date_trunc('month', effective_end_date), DATE '2024-02-01'),
        INTERVAL 1 MONTH))::DATE AS arr_month
    FROM subscription_charges
    WHERE subscription_status IN ('Active', 'Cancelled') AND charge_type = 'Recurring' AND mrr <> 0
), monthly AS (
    SELECT arr_month, account_id, ultimate_parent_account_id AS parent_id, 12 * sum(mrr) AS arr,
        12 * sum(if(rate_plan_name ILIKE '%saas%', mrr, 0)) AS saas_arr,
        12 * sum(if(rate_plan_name NOT ILIKE '%saas%' AND rate_plan_name ILIKE '%self-managed%',
            mrr, 0)) AS self_managed_arr,
        arr - saas_arr - self_managed_arr AS other_arr,
        sum(coalesce(quantity, 0))::BIGINT AS quantity,
        coalesce(string_agg(DISTINCT product_tier, ',' ORDER BY product_tier), '') AS product_tiers
    FROM counted JOIN crm_accounts USING (account_id)
    GROUP BY 1, 2, 3
)
SELECT *,
    date_diff('month', min(arr_month) OVER (PARTITION BY account_id), arr_month)::INT
        AS months_since_cohort_start,
    if(arr < 0, 0, 1 + len(list_filter(
        [250, 500, 1000, 2500, 5000, 10000, 25000, 50000, 100000, 500000, 1000000],
        lambda bound: arr > bound)))::INT AS arr_band
FROM monthly

WITH in_force AS (
    SELECT * FROM subscription_charges WHERE subscription_status IN ('Active', 'Cancelled')
)
SELECT subscription_name, product_tier, date_trunc('month', effective_start_date)::DATE AS start_month,
    12 * sum(mrr) AS arr, sum(in_force.quantity)::BIGINT AS quantity,
    12 * sum(list_price * in_force.quantity) AS list_arr,
    arr::DOUBLE / sum(in_force.quantity) AS arpu,
    (list_arr - arr)::DOUBLE / nullif(list_arr, 0) AS discount_share,
    bool_or(contains(rate_plan_name, 'EDU') OR coalesce(is_deleted, true)) AS is_excluded
FROM in_force LEFT JOIN crm_accounts USING (account_id)
WHERE charge_type = 'Recurring' AND mrr <> 0 AND in_force.quantity > 0
    AND invoice_number IS NOT NULL AND effective_start_date IS NOT NULL AND list_price IS NOT NULL
GROUP BY 1, 2, 3

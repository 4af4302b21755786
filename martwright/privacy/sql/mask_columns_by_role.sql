SELECT 'finance' AS reader_role, charge_id, product_tier, subscription_name, quantity, mrr,
    effective_start_date, created_at, charge_type = 'Recurring' AS is_recurring
FROM subscription_charges
UNION ALL
SELECT 'analyst', charge_id, product_tier, '***MASKED***', 0, 0, NULL, NULL, NULL
FROM subscription_charges

WITH counted AS (
    SELECT *, unnest(range(
        date_trunc('month', effective_start_date),
        least(date_trunc('month', effective_end_date), DATE '2024-02-01'),
        INTERVAL 1 MONTH))::DATE AS arr_month
    FROM subscription_charges
    WHERE subscription_status IN ('Active', 'Cancelled') AND charge_type = 'Recurring' AND mrr <> 0
), entities AS (
    SELECT 'subscription' AS entity_level, subscription_name AS entity_id, arr_month, mrr
    FROM counted
    UNION ALL SELECT 'account', account_id, arr_month, mrr FROM counted
    UNION ALL SELECT 'parent', ultimate_parent_account_id, arr_month, mrr
    FROM counted JOIN crm_accounts USING (account_id)
), latest AS (
    SELECT entity_level, entity_id, 12 * sum(mrr) AS arr
    FROM entities WHERE entity_id IS NOT NULL AND arr_month <= DATE '2023-12-01'
    GROUP BY entity_level, entity_id, arr_month
    QUALIFY arr_month = max(arr_month) OVER (PARTITION BY entity_level, entity_id)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY entity_level ORDER BY arr DESC) AS arr_rank FROM latest
)
SELECT *,
    CASE WHEN arr < 5000 THEN 'Under 5K' WHEN arr < 50000 THEN '5K to 50K'
        WHEN arr < 100000 THEN '50K to 100K' WHEN arr < 500000 THEN '100K to 500K'
        WHEN arr < 1000000 THEN '500K to 1M' ELSE '1M and above' END AS arr_segment,
    list_filter([25, 50, 100, 500, 1000, 5000], lambda band: arr_rank <= band)[1] AS rank_band
FROM ranked

WITH stated AS (
    SELECT *, count(*) AS occurrences FROM cloud_billing GROUP BY ALL
), lines AS (
    SELECT * FROM stated
    QUALIFY exported_at = max(exported_at) OVER (
        PARTITION BY billing_account_id, service, sku, project_id, resource_labels,
            usage_start_time, usage_amount, usage_unit, gross_cost, credits, invoice_month)
)
SELECT usage_start_time, project_id, sku.id AS sku_id,
    CASE WHEN regexp_full_match(invoice_month, '[0-9]{6}')
        THEN try_strptime(invoice_month, '%Y%m')::DATE END AS invoice_month,
    exported_at, occurrences, (gross_cost * occurrences)::DECIMAL(38, 6) AS cost_before_credits,
    (list_sum([coalesce(credit.amount, 0) FOR credit IN credits]) * occurrences)::DECIMAL(38, 6)
        AS total_credits,
    cost_before_credits + coalesce(total_credits, 0) AS total_cost
FROM lines

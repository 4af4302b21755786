WITH current_rows AS (
    SELECT *, lower(sku.description) AS billed FROM cloud_billing
    QUALIFY exported_at = max(exported_at) OVER (
        PARTITION BY billing_account_id, service, sku, project_id, resource_labels,
            usage_start_time, usage_amount, usage_unit, gross_cost, credits, invoice_month)
), units(usage_unit, quoted_in, size) AS (VALUES
    ('bytes', 'GiB', 2 ** 30), ('byte-seconds', 'GiB-hours', 2 ** 30 * 3600), ('seconds', 'hours', 3600)
), daily AS (
    SELECT usage_start_time::DATE AS usage_date,
        CASE WHEN billed LIKE '%egress%' THEN 'Data Transfer'
            WHEN billed LIKE '%storage%' OR billed LIKE '%disk%' THEN 'Storage'
            WHEN billed LIKE '%instance%' THEN 'Compute'
            WHEN billed LIKE '%operations%' THEN 'Requests'
            WHEN regexp_matches(billed, '\blog\b') THEN 'Logging' ELSE 'Other' END AS usage_kind,
        coalesce(quoted_in, usage_unit) AS pricing_unit,
        sum(usage_amount / coalesce(size, 1)) AS usage_amount,
        sum(gross_cost + coalesce(list_sum([credit.amount FOR credit IN credits]), 0)) AS net_cost
    FROM current_rows LEFT JOIN units USING (usage_unit) GROUP BY ALL
)
SELECT *, net_cost::DOUBLE / nullif(usage_amount, 0) AS cost_per_unit FROM daily

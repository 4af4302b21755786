WITH current_rows AS (
    SELECT * FROM cloud_billing
    QUALIFY exported_at = max(exported_at) OVER (
        PARTITION BY billing_account_id, service, sku, project_id, resource_labels,
            usage_start_time, usage_amount, usage_unit, gross_cost, credits, invoice_month)
), ruled AS (
    SELECT usage_start_time::DATE AS usage_date, project_id,
        (gross_cost + coalesce(list_sum([credit.amount FOR credit IN credits]), 0))::DECIMAL(30, 6)
            AS cost,
        [lower(tag.label_value) FOR tag IN resource_labels IF lower(tag.label_key) = 'role'] AS roles,
        CASE WHEN sku.description ILIKE '%egress%' AND lower(project_id) = 'prod-main' THEN 'network'
            WHEN lower(service.description) = 'object storage' THEN 'storage'
            ELSE concat_ws('+',
                if(len([name FOR name IN roles IF name LIKE 'db-%']) > 0, 'database', NULL),
                if(lower(project_id) = 'prod-runners' OR 'runner' IN roles, 'runners', NULL))
        END AS rule
    FROM current_rows
), splits(rule, receiver, share) AS (VALUES
    ('network', 'repository network', 0.76), ('network', 'proxy', 0.24),
    ('storage', 'packages', 0.5), ('storage', 'registry', 0.5), ('', 'unallocated', 1.0)
)
SELECT usage_date, project_id, coalesce(receiver, rule) AS allocated_service,
    sum(cost * coalesce(share, 1.0)) AS net_cost
FROM ruled LEFT JOIN splits USING (rule) GROUP BY ALL

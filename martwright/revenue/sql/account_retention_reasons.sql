WITH counted AS (
    SELECT *, unnest(range(
        date_trunc('month', effective_start_date),
        least(date_trunc('month', effective_end_date), DATE '2024-02-01'),
        INTERVAL 1 MONTH))::DATE AS arr_month
    FROM subscription_charges
    WHERE subscription_status IN ('Active', 'Cancelled') AND charge_type = 'Recurring' AND mrr <> 0
), monthly AS (
    SELECT account_id, arr_month, sum(mrr) AS mrr, sum(coalesce(quantity, 0))::BIGINT AS seats,
        max(coalesce(list_position(['Starter', 'Premium', 'Ultimate'], product_tier), 0)) AS tier,
        list_sort(list_distinct(list(product_tier))) AS products
    FROM counted WHERE account_id IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT base.account_id, (base.arr_month + INTERVAL 12 MONTH)::DATE AS retention_month,
        base.mrr AS original_mrr, coalesce(later.mrr, 0) AS net_retention_mrr,
        net_retention_mrr = 0 AND original_mrr > 0 AS is_cancelled,
        sign(net_retention_mrr - original_mrr) AS direction,
        base.products = later.products AS same_products,
        later.seats - base.seats AS added_seats, later.tier - base.tier AS tier_step,
        base.tier = 0 OR later.tier = 0 AS is_unranked,
        later.mrr * base.seats - base.mrr * later.seats AS price_gap,
        later.mrr / nullif(later.seats, 0) - base.mrr / nullif(base.seats, 0) AS price_step
    FROM monthly AS base LEFT JOIN monthly AS later ON later.account_id = base.account_id
        AND later.arr_month = base.arr_month + INTERVAL 12 MONTH
    WHERE base.arr_month <= DATE '2023-01-01'
)
SELECT account_id, retention_month, original_mrr, net_retention_mrr,
    CASE WHEN is_cancelled THEN 'Cancelled'
        WHEN direction < 0 AND net_retention_mrr > 0 THEN 'Downgraded'
        WHEN direction > 0 THEN 'Upgraded'
        WHEN direction = 0 THEN 'Maintained' ELSE 'Other' END AS retention_type,
    CASE WHEN same_products AND direction <> 0 AND sign(added_seats) <> direction THEN 'Price'
        WHEN same_products AND direction <> 0 AND sign(price_gap) <> direction THEN 'Seats'
        WHEN same_products AND direction <> 0 THEN 'Price and Seats'
        WHEN NOT same_products AND added_seats <> 0 THEN 'Product and Seats'
        WHEN NOT same_products THEN if(tier_step * direction < 0, 'Price', 'Product')
        WHEN is_cancelled THEN 'Cancelled' ELSE 'Unknown' END AS retention_reason,
    CASE WHEN is_cancelled THEN 'Cancelled' WHEN is_unranked THEN 'Not Valid'
        ELSE ['Downgraded', 'Maintained', 'Upgraded'][2 + sign(tier_step)] END AS plan_change,
    CASE WHEN is_cancelled THEN 'Cancelled'
        ELSE ['Contraction', 'Maintained', 'Expansion'][2 + sign(added_seats)] END AS seat_change,
    price_step::DOUBLE AS price_per_seat_change
FROM paired

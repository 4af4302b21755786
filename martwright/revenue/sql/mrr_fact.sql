WITH spans AS (
    SELECT *, date_diff('month', effective_start_date, effective_end_date) AS months
    FROM subscription_charges WHERE subscription_status <> 'Draft'
), earning AS (
    SELECT * FROM spans WHERE charge_type = 'Recurring' AND mrr <> 0
    UNION ALL
    SELECT * REPLACE (
        0 AS quantity,
        (sign(tcv) * (((abs(tcv) * 200)::HUGEINT + months) // (2 * months)))::DECIMAL(18, 0)
            * 0.01 AS mrr)
    FROM spans
    WHERE product_tier = 'Trueup' AND charge_type <> 'Recurring' AND tcv IS NOT NULL AND months > 0
), monthly AS (
    SELECT *, unnest(range(
        date_trunc('month', effective_start_date),
        least(date_trunc('month', effective_end_date), DATE '2024-02-01'),
        INTERVAL 1 MONTH))::DATE AS mrr_month
    FROM earning
)
SELECT charge_id, mrr_month, md5(strftime(mrr_month, '%Y%m%d') || '-' || charge_id) AS mrr_id,
    subscription_name, subscription_status, account_id, quantity,
    mrr::DECIMAL(18, 2) AS mrr, (mrr * 12)::DECIMAL(38, 2) AS arr
FROM monthly

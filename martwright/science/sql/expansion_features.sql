WITH counted AS (
    SELECT *, unnest(range(
        date_trunc('month', effective_start_date),
        least(date_trunc('month', effective_end_date), DATE '2024-02-01'),
        INTERVAL 1 MONTH))::DATE AS arr_month
    FROM subscription_charges
    WHERE subscription_status IN ('Active', 'Cancelled') AND charge_type = 'Recurring' AND mrr <> 0
), monthly AS (
    SELECT account_id, arr_month, 12 * sum(mrr) AS arr, sum(coalesce(quantity, 0))::BIGINT AS seats,
        count(DISTINCT subscription_name) AS subscription_count,
        bool_or(product_tier = 'Ultimate') IS TRUE AS has_ultimate
    FROM counted WHERE account_id IS NOT NULL GROUP BY ALL
), other_months AS (
    SELECT account_id, date_diff('month', min(arr_month), DATE '2023-10-01')::INT AS tenure_months,
        max(arr) FILTER (arr_month = DATE '2022-10-01') AS year_ago,
        list(arr) FILTER (arr_month > DATE '2023-10-01') AS later
    FROM monthly GROUP BY account_id
), deals AS (
    SELECT * FROM opportunity_versions WHERE system_modstamp < DATE '2023-11-01'
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC) = 1
), outcomes AS (
    SELECT account_id, count(*) FILTER (stage_name = 'Closed Won') AS won,
        count(*) FILTER (contains(stage_name, 'Lost')) AS lost
    FROM deals WHERE NOT is_deleted AND close_date BETWEEN DATE '2022-11-01' AND DATE '2023-10-31'
    GROUP BY account_id
)
SELECT account_id, arr, seats, subscription_count, has_ultimate, tenure_months,
    coalesce(year_ago, 0) AS prior_year_arr, coalesce(won, 0) AS won_deals,
    coalesce(lost, 0) AS lost_deals,
    greatest(coalesce(later[1], 0), coalesce(later[2], 0), coalesce(later[3], 0)) AS future_arr,
    future_arr * 10 > arr * 11 AS is_expanded
FROM monthly JOIN other_months USING (account_id) LEFT JOIN outcomes USING (account_id)
WHERE arr_month = DATE '2023-10-01' AND arr > 0

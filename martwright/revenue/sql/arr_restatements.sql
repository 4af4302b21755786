WITH charge_months AS (
    SELECT *, unnest(range(
        date_trunc('month', effective_start_date),
        least(date_trunc('month', effective_end_date), DATE '2024-02-01'),
        INTERVAL 1 MONTH))::DATE AS arr_month
    FROM subscription_charges
    WHERE subscription_status <> 'Draft' AND charge_type = 'Recurring' AND mrr <> 0
), versions AS (
    SELECT subscription_name AS name, subscription_version AS number, max(created_at) AS booked_at
    FROM subscription_charges WHERE subscription_status <> 'Draft' GROUP BY ALL
), judged AS (
    SELECT *, subscription_status IN ('Active', 'Cancelled') AS counts_now, subscription_version = (
        SELECT max(number) FROM versions
        WHERE name = subscription_name AND booked_at < arr_month + INTERVAL 1 MONTH) AS counted_then
    FROM charge_months
)
SELECT subscription_name, arr_month, 12 * sum(if(counted_then, mrr, 0)) AS reported_arr,
    12 * sum(if(counts_now, mrr, 0)) AS current_arr, current_arr - reported_arr AS restatement
FROM judged WHERE counts_now OR counted_then GROUP BY 1, 2

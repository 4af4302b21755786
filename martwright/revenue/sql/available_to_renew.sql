WITH charges AS (
    SELECT * FROM subscription_charges WHERE subscription_status <> 'Draft'
), versions AS (
    SELECT subscription_name, subscription_version,
        date_trunc('month', max(term_start_date))::DATE AS start_month,
        date_trunc('month', max(term_end_date))::DATE AS renewal_month
    FROM charges GROUP BY ALL
), unamended AS (
    SELECT *, (year(renewal_month) + (month(renewal_month) > 1)::INT)::INT AS renewal_fiscal_year
    FROM versions WHERE start_month IS NOT NULL AND renewal_month IS NOT NULL
    QUALIFY start_month IS DISTINCT FROM
        lead(start_month) OVER (PARTITION BY subscription_name ORDER BY subscription_version)
), standing AS (
    SELECT * FROM unamended
    WINDOW later AS (PARTITION BY subscription_name ORDER BY subscription_version)
    QUALIFY (lead(renewal_month) OVER later = renewal_month
        OR lead(renewal_month, 2) OVER later = renewal_month
        OR lead(renewal_fiscal_year) OVER later = renewal_fiscal_year
        OR min(start_month) OVER (later ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) < start_month
    ) IS NOT TRUE
)
SELECT subscription_name, subscription_version, renewal_month, renewal_fiscal_year,
    12 * coalesce((
        SELECT sum(mrr) FROM charges
        WHERE charges.subscription_name = standing.subscription_name
            AND charges.subscription_version = standing.subscription_version
            AND charge_type = 'Recurring' AND date_trunc('month', effective_end_date) = renewal_month
    ), 0) AS arr
FROM standing
QUALIFY subscription_version
    = max(subscription_version) OVER (PARTITION BY subscription_name, start_month)

WITH RECURSIVE slugged AS (
    SELECT *, lower(regexp_replace(
        regexp_replace(subscription_name, ' +', ' ', 'g'), '[^A-Za-z0-9]', '-', 'g')) AS slug
    FROM subscription_charges WHERE subscription_status IN ('Active', 'Cancelled')
), links AS (
    SELECT DISTINCT slug, lower(regexp_replace(
        regexp_replace(listed, ' +', ' ', 'g'), '[^A-Za-z0-9]', '-', 'g')) AS renewal
    FROM slugged, unnest(string_split(renewal_names, ' || ')) AS names(listed)
), lineages AS (
    SELECT slug AS origin, slug AS reached FROM slugged
    UNION
    SELECT origin, renewal FROM lineages JOIN links ON slug = reached
), monthly AS (
    SELECT slug, mrr_month::DATE AS mrr_month, sum(mrr) AS mrr
    FROM slugged, unnest(range(
        date_trunc('month', effective_start_date),
        least(date_trunc('month', effective_end_date), DATE '2024-02-01'),
        INTERVAL 1 MONTH)) AS months(mrr_month)
    WHERE charge_type = 'Recurring' AND mrr <> 0
    GROUP BY ALL
), credited AS (
    SELECT origin, mrr_month AS later_month, sum(mrr) AS net
    FROM lineages JOIN monthly ON slug = reached GROUP BY ALL
)
SELECT slug AS subscription_slug, (mrr_month + INTERVAL 12 MONTH)::DATE AS retention_month,
    mrr AS original_mrr, coalesce(net, 0) AS net_retention_mrr,
    if(net > 0, least(net, mrr), 0) AS gross_retention_mrr,
    CASE WHEN net_retention_mrr = 0 AND mrr > 0 THEN 'Cancelled'
        WHEN net > 0 AND net < mrr THEN 'Downgraded'
        WHEN net_retention_mrr > mrr THEN 'Upgraded'
        WHEN net_retention_mrr = mrr THEN 'Maintained' ELSE 'Other' END AS churn_type
FROM monthly LEFT JOIN credited ON origin = slug AND later_month = mrr_month + INTERVAL 12 MONTH
WHERE mrr_month <= DATE '2023-01-01'

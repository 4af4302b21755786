WITH RECURSIVE slugged AS (
    SELECT *, lower(regexp_replace(
        regexp_replace(subscription_name, ' +', ' ', 'g'), '[^A-Za-z0-9]', '-', 'g')) AS slug
    FROM subscription_charges WHERE subscription_status IN ('Active', 'Cancelled')
), subscriptions AS (
    SELECT slug, date_trunc('month', min(effective_start_date))::DATE AS start_month
    FROM slugged GROUP BY slug
), links AS (
    SELECT DISTINCT slug, lower(regexp_replace(
        regexp_replace(listed, ' +', ' ', 'g'), '[^A-Za-z0-9]', '-', 'g')) AS renewal
    FROM slugged, unnest(string_split(renewal_names, ' || ')) AS names(listed)
), walks AS (
    SELECT slug AS origin, slug AS reached, [slug] AS visited FROM subscriptions
    UNION ALL
    SELECT origin, renewal, list_append(visited, renewal)
    FROM walks JOIN links ON slug = reached
    WHERE renewal IN (SELECT slug FROM subscriptions) AND NOT list_contains(visited, renewal)
), pairs AS (
    SELECT origin, reached, (min(len(visited)) - 1)::INT AS distance FROM walks GROUP BY ALL
), descendants AS (
    SELECT origin AS subscription_slug,
        coalesce(string_agg(reached, ',' ORDER BY distance, reached) FILTER (distance > 0), '')
            AS lineage,
        count(*) - 1 AS renewal_count
    FROM pairs GROUP BY origin
)
SELECT descendants.*, origin AS ultimate_parent, distance AS parent_distance,
    start_month AS cohort_month
FROM descendants JOIN pairs ON reached = subscription_slug JOIN subscriptions ON slug = origin
QUALIFY row_number() OVER (
    PARTITION BY reached ORDER BY distance DESC, start_month NULLS LAST, origin) = 1

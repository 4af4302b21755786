WITH trusted AS (
    SELECT *, try_strptime(derived_tstamp, '%Y-%m-%d %H:%M:%S.%g') AS event_at
    FROM web_events
    QUALIFY count(*) OVER (PARTITION BY event_id) = 1
        AND derived_tstamp LIKE '____-__-__ __:__:__.___' AND year(event_at) > 1970
), views AS (
    SELECT *, lower(regexp_extract(page_urlquery, '(^|&)utm_source=([^&]*)', 2)) AS source,
        CASE WHEN source LIKE '%search%' THEN 'Paid Search'
            WHEN source LIKE '%letter%' OR source LIKE '%mail%' THEN 'Email'
            WHEN source LIKE '%partner%' THEN 'Partner' WHEN source <> '' THEN 'Other Campaign'
            WHEN '.' || refr_urlhost ILIKE '%.example.com' THEN NULL
            WHEN refr_urlhost ILIKE 'search.%' THEN 'Organic Search'
            WHEN refr_urlhost <> '' THEN 'Referral' END AS channel,
        regexp_full_match(page_urlpath, '/subscriptions/[a-zA-Z0-9-]+/success/create_subscription')
            IS TRUE AS is_purchase
    FROM trusted WHERE event_type = 'page_view'
), purchases AS (
    SELECT event_id AS purchase_id, domain_userid AS buyer, event_at AS bought_at
    FROM views WHERE is_purchase
), touches AS (
    SELECT event_id, event_at, channel, purchase_id
    FROM views JOIN purchases ON buyer = domain_userid AND event_at <= bought_at
    WHERE channel IS NOT NULL AND NOT is_purchase
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY bought_at, purchase_id) = 1
    UNION ALL
    SELECT event_id, event_at, channel, event_id FROM views WHERE channel IS NOT NULL AND is_purchase
), credited AS (
    SELECT *, count(*) OVER (PARTITION BY purchase_id) AS shares,
        row_number() OVER (PARTITION BY purchase_id ORDER BY event_at, event_id) AS place
    FROM purchases LEFT JOIN touches USING (purchase_id)
)
SELECT date_trunc('month', bought_at)::DATE AS purchase_month,
    coalesce(channel, 'Direct') AS channel, count(event_id) AS touches,
    count(*) FILTER (place = 1) AS first_touch_purchases,
    count(*) FILTER (place = shares) AS last_touch_purchases,
    sum(1 / shares) AS linear_purchases
FROM credited GROUP BY ALL

WITH trusted AS (
    SELECT *, try_strptime(derived_tstamp, '%Y-%m-%d %H:%M:%S.%g') AS event_at
    FROM web_events
    QUALIFY count(*) OVER (PARTITION BY event_id) = 1
        AND derived_tstamp LIKE '____-__-__ __:__:__.___' AND year(event_at) > 1970
)
SELECT domain_sessionid,
    min(event_at) FILTER (event_type = 'page_view' AND page_urlpath = '/subscriptions/new'
        AND refr_urlhost = 'www.example.com'
        AND regexp_matches(page_urlquery, 'plan_id=(premium|ultimate)')) AS started_at,
    min(event_at) FILTER (event_type = 'page_view' AND regexp_full_match(
        page_urlpath, '/subscriptions/[a-zA-Z0-9-]+/success/create_subscription')) AS succeeded_at,
    succeeded_at IS NOT NULL AS has_success,
    count(*) FILTER (event_type = 'struct' AND se_category = 'checkout'
        AND se_action = 'click_button') AS checkout_clicks
FROM trusted WHERE domain_sessionid IS NOT NULL
GROUP BY 1 HAVING started_at IS NOT NULL

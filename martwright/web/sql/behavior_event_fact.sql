WITH trusted AS (
    SELECT *, try_strptime(derived_tstamp, '%Y-%m-%d %H:%M:%S.%g') AS event_at
    FROM web_events
    QUALIFY count(*) OVER (PARTITION BY event_id) = 1
        AND derived_tstamp LIKE '____-__-__ __:__:__.___' AND year(event_at) > 1970
)
SELECT event_id, event_at AS behavior_at, domain_sessionid,
    md5(concat(se_category, '-', se_action, '-', se_label)) AS event_sk,
    md5(concat(page_urlhost, '-', page_urlpath)) AS page_sk,
    md5(coalesce(br_family, '')) AS browser_sk, md5(coalesce(os_family, '')) AS os_sk
FROM trusted WHERE event_type = 'struct' AND event_at >= DATE '2022-01-01'

WITH trusted AS (
    SELECT *, try_strptime(derived_tstamp, '%Y-%m-%d %H:%M:%S.%g') AS event_at
    FROM web_events
    QUALIFY count(*) OVER (PARTITION BY event_id) = 1
        AND derived_tstamp LIKE '____-__-__ __:__:__.___' AND year(event_at) > 1970
), counted AS (
    SELECT *, event_type = 'page_view' AS is_view
    FROM trusted WHERE event_type IN ('page_view', 'page_ping')
), sessions AS (
    SELECT domain_sessionid,
        first(domain_userid ORDER BY event_at, event_id) FILTER (is_view) AS domain_userid,
        min(event_at) AS started_at, max(event_at) AS ended_at,
        count(*) FILTER (is_view) AS page_views,
        30 * count(*) FILTER (NOT is_view) AS engaged_seconds, page_views = 1 AS is_bounce,
        first(page_urlpath ORDER BY event_at, event_id) FILTER (is_view) AS landing_path,
        last(page_urlpath ORDER BY event_at, event_id) FILTER (is_view) AS exit_path,
        first(refr_urlhost ORDER BY event_at, event_id) FILTER (is_view) AS referrer_host
    FROM counted WHERE domain_sessionid IS NOT NULL GROUP BY 1 HAVING page_views > 0
), visitors AS (
    SELECT domain_userid, last(user_id ORDER BY event_at, event_id) AS stitched_user_id
    FROM counted WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT domain_sessionid, domain_userid, stitched_user_id,
    CASE WHEN domain_userid IS NOT NULL
        THEN row_number() OVER (PARTITION BY domain_userid ORDER BY started_at, domain_sessionid)
    END AS session_index,
    sessions.* EXCLUDE (domain_sessionid, domain_userid)
FROM sessions LEFT JOIN visitors USING (domain_userid)

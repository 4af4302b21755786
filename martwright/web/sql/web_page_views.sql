WITH trusted AS (
    SELECT *, try_strptime(derived_tstamp, '%Y-%m-%d %H:%M:%S.%g') AS event_at
    FROM web_events
    QUALIFY count(*) OVER (PARTITION BY event_id) = 1
        AND derived_tstamp LIKE '____-__-__ __:__:__.___' AND year(event_at) > 1970
), unpacked AS (
    SELECT *, (CASE WHEN json_valid(contexts) THEN contexts END)->'$.data[*]' AS entries,
        [e FOR e IN entries IF (e->>'schema') = 'example/web_page/1-0-0'] AS pages,
        [e FOR e IN entries IF (e->>'schema') = 'example/performance_timing/1-0-0'] AS timings,
        pages[1]->>'$.data.id' AS web_page_id,
        try_cast(timings[1]->>'$.data.loadEventEnd' AS BIGINT)
            - try_cast(timings[1]->>'$.data.navigationStart' AS BIGINT) AS elapsed
    FROM trusted WHERE event_type IN ('page_view', 'page_ping')
), views AS (
    SELECT web_page_id, domain_sessionid, page_urlpath,
        min(event_at) OVER page AS started_at, max(event_at) OVER page AS ended_at,
        30 * count(*) FILTER (event_type = 'page_ping') OVER page AS engaged_seconds,
        if(elapsed >= 0, elapsed, NULL) AS load_ms
    FROM unpacked WHERE web_page_id IS NOT NULL
    WINDOW page AS (PARTITION BY web_page_id)
    QUALIFY event_type = 'page_view'
        AND row_number() OVER (PARTITION BY web_page_id, event_type ORDER BY event_at, event_id) = 1
)
SELECT *, CASE WHEN domain_sessionid IS NOT NULL
    THEN row_number() OVER (PARTITION BY domain_sessionid ORDER BY started_at, web_page_id)
    END AS index_in_session
FROM views

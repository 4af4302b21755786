WITH timed AS (
    SELECT *, CASE WHEN derived_tstamp LIKE '____-__-__ __:__:__.___'
        THEN try_strptime(derived_tstamp, '%Y-%m-%d %H:%M:%S.%g') END AS reported_at
    FROM web_events
), kept AS (
    SELECT *, if(year(reported_at) <= 1970, collector_tstamp, reported_at) AS event_at,
        date_trunc('month', event_at)::DATE AS event_month
    FROM timed
    WHERE reported_at IS NOT NULL AND app_id IS NOT NULL AND (v_tracker LIKE 'rb%'
        OR v_tracker LIKE 'js%' AND lower(page_urlhost) NOT IN ('staging.example.com', 'localhost'))
    QUALIFY count(*) OVER (PARTITION BY event_month, event_id) = 1
), unpacked AS (
    SELECT *, (CASE WHEN json_valid(contexts) THEN contexts END)->'$.data[*]' AS entries,
        [e FOR e IN entries IF (e->>'schema') = 'example/web_page/1-0-0'] AS pages,
        [e FOR e IN entries IF (e->>'schema') LIKE 'example/standard/%'] AS standards,
        [p FOR p IN string_split(page_urlquery, '&') IF starts_with(p, 'utm_source=')] AS sources
    FROM kept
)
SELECT event_month, event_id, event_at, event_type, pages[1]->>'$.data.id' AS web_page_id,
    try_cast(standards[1]->>'$.data.namespace_id' AS BIGINT) AS namespace_id,
    standards[1]->>'$.data.plan' AS plan_name, nullif(sources[1][12:], '') AS utm_source,
    (unstruct_event <> '' AND NOT json_valid(unstruct_event)) IS TRUE AS is_bad_unstruct_event
FROM unpacked WHERE coalesce(len(pages), 0) <= 1

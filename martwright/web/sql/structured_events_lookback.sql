WITH timed AS (
    SELECT *, CASE WHEN derived_tstamp LIKE '____-__-__ __:__:__.___'
        THEN try_strptime(derived_tstamp, '%Y-%m-%d %H:%M:%S.%g') END AS reported_at
    FROM web_events
), structured AS (
    SELECT * FROM timed WHERE event_type = 'struct'
), first_run AS (
    SELECT event_id, DATE '2023-12-15' AS loaded_on, min(reported_at) AS event_at
    FROM structured WHERE uploaded_at <= loaded_on AND reported_at >= loaded_on - 400 GROUP BY 1
), two_runs AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT event_id, DATE '2024-01-08' AS run_day, min(reported_at)
    FROM structured WHERE uploaded_at <= run_day AND reported_at >= run_day - 30
        AND event_id NOT IN (SELECT event_id FROM first_run WHERE event_at >= DATE '2023-12-09')
    GROUP BY 1
), three_runs AS (
    SELECT * FROM two_runs
    UNION ALL
    SELECT event_id, DATE '2024-02-01' AS run_day, min(reported_at)
    FROM structured WHERE uploaded_at <= run_day AND reported_at >= run_day - 30
        AND event_id NOT IN (SELECT event_id FROM two_runs WHERE event_at >= DATE '2024-01-02')
    GROUP BY 1
)
SELECT * FROM three_runs WHERE event_at >= DATE '2024-02-01' - 400

WITH trusted AS (
    SELECT *, try_strptime(derived_tstamp, '%Y-%m-%d %H:%M:%S.%g') AS event_at
    FROM web_events
    QUALIFY count(*) OVER (PARTITION BY event_id) = 1
        AND derived_tstamp LIKE '____-__-__ __:__:__.___' AND year(event_at) > 1970
), steps(step_number, step_name, se_action, se_label) AS (VALUES
    (1, 'plan shown', 'render', 'plan_step'),
    (2, 'billing entered', 'click_button', 'continue_billing'),
    (3, 'purchase confirmed', 'click_button', 'confirm_purchase')
), marks AS (
    SELECT domain_sessionid AS session_id, step_number, event_at
    FROM trusted JOIN steps USING (se_action, se_label)
    WHERE event_type = 'struct' AND se_category = 'checkout' AND domain_sessionid IS NOT NULL
), sessions AS (
    SELECT min(a.event_at) AS started_at, max(coalesce(c.step_number, b.step_number, 1)) AS furthest
    FROM marks AS a
    LEFT JOIN marks AS b
        ON b.session_id = a.session_id AND b.step_number = 2 AND b.event_at >= a.event_at
    LEFT JOIN marks AS c
        ON c.session_id = a.session_id AND c.step_number = 3 AND c.event_at >= b.event_at
    WHERE a.step_number = 1
    GROUP BY a.session_id
)
SELECT date_trunc('month', started_at)::DATE AS event_month, step_number, step_name,
    count(*) FILTER (furthest >= step_number) AS session_count,
    count(*) FILTER (furthest = step_number - 1) AS lost_sessions,
    if(step_number > 1, session_count / nullif(session_count + lost_sessions, 0), NULL) AS conversion
FROM sessions, steps
GROUP BY event_month, step_number, step_name

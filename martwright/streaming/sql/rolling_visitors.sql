-- The exact figures; the job estimates visitor_count from sketches.
SELECT app_id, collector_tstamp::DATE + later::INT AS window_last_day, count(*) AS event_count,
    count(DISTINCT domain_userid) AS visitor_count
FROM web_events, range(28) AS days(later)
WHERE app_id IS NOT NULL AND domain_userid IS NOT NULL
    AND uploaded_at <= collector_tstamp + INTERVAL 60 DAY
GROUP BY ALL ORDER BY ALL

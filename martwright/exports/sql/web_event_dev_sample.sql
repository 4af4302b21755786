-- Holds as long as at most 5,000,000 rows qualify; beyond that, the choice of rows is free.
SELECT event_id, event_type, collector_tstamp, uploaded_at
FROM web_events WHERE uploaded_at::DATE > DATE '2024-01-25'

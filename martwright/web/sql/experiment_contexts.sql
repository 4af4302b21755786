WITH entries AS (
    SELECT event_id,
        unnest((CASE WHEN json_valid(contexts) THEN contexts END)->'$.data[*]') AS entry
    FROM web_events WHERE app_id IS NOT NULL AND v_tracker[:2] IN ('js', 'rb')
)
SELECT DISTINCT event_id, entry->>'$.data.experiment' AS experiment_name,
    entry->>'$.data.key' AS context_key, entry->>'$.data.variant' AS experiment_variant,
    CASE WHEN json_type(entry, '$.data.migration_keys') = 'ARRAY'
        THEN coalesce(array_to_string(entry->>'$.data.migration_keys[*]', ', '), '')
    END AS migration_keys
FROM entries WHERE lower(entry->>'schema') LIKE 'example/experiment/%'

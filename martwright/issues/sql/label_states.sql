WITH changes AS (
    SELECT *, unnest(regexp_extract_all(note_text, '~"([^"]*)"', 1)) AS label_name
    FROM issue_notes WHERE is_system AND (note_text LIKE 'added %' OR note_text LIKE 'removed %')
), latest AS (
    SELECT noteable_type, noteable_id, label_name,
        max(created_at) FILTER (note_text LIKE 'added %') AS added_at,
        max(created_at) FILTER (note_text LIKE 'removed %') AS last_removal
    FROM changes GROUP BY ALL
)
SELECT * EXCLUDE (last_removal),
    if(added_at IS NULL OR last_removal > added_at, last_removal, NULL) AS removed_at,
    if(removed_at IS NULL, 'added', 'removed') AS latest_state
FROM latest

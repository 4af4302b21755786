WITH users AS (
    SELECT * FROM app_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), notes AS (
    SELECT DISTINCT * FROM issue_notes
), segments AS (
    SELECT *, regexp_extract_all(CASE
        WHEN event_kind = 'reassigned' AND note_text LIKE 'Reassigned%' THEN note_text
        WHEN event_kind = 'assigned' AND note_text LIKE 'assigned%'
            THEN split_part(note_text, 'unassigned ', 1)
        WHEN event_kind = 'unassigned' THEN split_part(note_text, 'unassigned ', 2)
    END, '@([^\s,]+)', 1) AS names
    FROM notes, unnest(['reassigned', 'assigned', 'unassigned']) AS kinds(event_kind)
    WHERE noteable_type = 'MergeRequest' AND (note_text LIKE 'assigned to%'
        OR note_text LIKE 'unassigned%' OR note_text LIKE 'Reassigned%')
), mentions AS (
    SELECT *, unnest(names) AS username, unnest(range(len(names)))::INT AS rank_in_event
    FROM segments
)
SELECT mentions.id AS note_id, event_kind, rank_in_event, users.id AS event_user_id,
    noteable_id AS merge_request_id, mentions.created_at AS note_created_at
FROM mentions JOIN users USING (username) LEFT JOIN users AS authors ON authors.id = author_id
WHERE users.user_state IS DISTINCT FROM 'blocked' AND authors.user_state IS DISTINCT FROM 'blocked'

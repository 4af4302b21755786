WITH notes AS (
    SELECT *, first(id) OVER thread AS opening_id, first(author_id) OVER thread AS opener_id,
        first(created_at) OVER thread AS opened_at
    FROM issue_notes WHERE noteable_type = 'Issue'
    WINDOW thread AS (PARTITION BY noteable_id ORDER BY created_at, id)
), answered AS (
    SELECT noteable_id AS ticket_id, opened_at, min(created_at) AS replied_at
    FROM notes WHERE id <> opening_id AND NOT is_system AND author_id IS NOT NULL
        AND author_id IS DISTINCT FROM opener_id
    GROUP BY ALL
), tickets AS (
    SELECT ticket_id, answered.opened_at,
        (epoch_us(replied_at) - epoch_us(answered.opened_at)) // 60000000 AS reply_minutes,
        last(regexp_extract_all(note_text, '~"priority::([^"]*)"', 1)[-1] ORDER BY created_at, id)
            AS priority
    FROM answered LEFT JOIN notes ON noteable_id = ticket_id AND created_at <= replied_at
        AND is_system AND note_text LIKE 'added %~"priority::%"%'
    GROUP BY 1, 2, 3
)
SELECT *, coalesce(
    reply_minutes <= CASE priority
        WHEN 'urgent' THEN 30
        WHEN 'high' THEN if(dayname(opened_at) = 'Friday' AND hour(opened_at) >= 20, 3120, 240)
        WHEN 'normal' THEN if(dayname(opened_at) = 'Friday' AND hour(opened_at) >= 16, 3360, 480)
        WHEN 'low' THEN if(dayname(opened_at) = 'Friday' AND hour(opened_at) >= 1, 4320, 1440) END
    OR dayname(opened_at) = 'Saturday' AND priority IN ('high', 'normal', 'low')
    OR dayname(opened_at) = 'Sunday' AND reply_minutes <= 4320, false) AS sla_met
FROM tickets

WITH notes AS (
    SELECT *, noteable_id AS issue_id FROM issue_notes WHERE noteable_type = 'Issue'
), issues AS (
    SELECT issue_id, min(created_at)::DATE AS created_on FROM notes GROUP BY issue_id
), days AS (
    SELECT *, unnest(range(created_on, DATE '2024-02-01', INTERVAL 1 DAY))::DATE AS report_date
    FROM issues WHERE created_on > DATE '2022-02-01'
), states AS (
    SELECT issue_id, report_date, last(note_text ORDER BY created_at, id) AS state
    FROM days JOIN notes USING (issue_id)
    WHERE is_system AND note_text IN ('closed', 'reopened') AND created_at::DATE < report_date
    GROUP BY ALL
), labels_on AS (
    SELECT issue_id, report_date, level
    FROM days JOIN notes USING (issue_id)
    JOIN range(1, 5) AS levels(level) ON contains(note_text, '~"severity::' || level || '"')
    WHERE is_system AND regexp_matches(note_text, '^(added|removed) ')
        AND created_at::DATE <= report_date
    GROUP BY 1, 2, 3 HAVING last(note_text ORDER BY created_at, id) LIKE 'added %'
)
SELECT issue_id, report_date, if(state = 'closed', 'closed', 'open') AS issue_state,
    if(state = 'closed', NULL, report_date - created_on)::INT AS open_age_days,
    coalesce('S' || min(level), 'No Severity') AS severity
FROM days
LEFT JOIN states USING (issue_id, report_date)
LEFT JOIN labels_on USING (issue_id, report_date)
GROUP BY 1, 2, 3, 4

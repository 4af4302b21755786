WITH RECURSIVE redirects AS (
    SELECT noteable_id, try_cast(split_part(note_text, '#', 2) AS BIGINT) AS target
    FROM issue_notes
    WHERE noteable_type = 'Issue' AND is_system
        AND regexp_full_match(note_text, '(moved to|marked as a duplicate of) #[0-9]{1,18}')
    QUALIFY row_number() OVER (
        PARTITION BY noteable_id ORDER BY note_text LIKE 'moved%' DESC, id DESC) = 1
), chains AS (
    SELECT DISTINCT noteable_id AS issue_id, [noteable_id] AS ids
    FROM issue_notes ANTI JOIN redirects USING (noteable_id) WHERE noteable_type = 'Issue'
    UNION ALL
    SELECT noteable_id, [noteable_id] || ids FROM chains JOIN redirects ON target = issue_id
)
SELECT issue_id, ids[-1] AS final_issue_id, array_to_string(ids, ',') AS issue_lineage,
    len(ids) > 1 AS is_redirected
FROM chains

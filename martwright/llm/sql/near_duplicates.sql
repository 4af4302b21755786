WITH RECURSIVE worded AS (
  SELECT doc_id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id,
         unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))])
           AS shingle
  FROM worded
  WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id)
  GROUP BY doc_id
), pairs AS (
  SELECT a.doc_id AS ours, b.doc_id AS theirs, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY ALL
), links AS MATERIALIZED (
  SELECT ours, theirs
  FROM pairs JOIN sizes a ON a.doc_id = ours JOIN sizes b ON b.doc_id = theirs
  WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
  SELECT doc_id, doc_id AS reached FROM documents
  UNION
  SELECT doc_id, theirs FROM reachable JOIN links ON ours = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles

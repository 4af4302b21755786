WITH worded AS (
  SELECT is_item, id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark)
), widths AS (
  SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), phrases AS (
  SELECT is_item, id, width,
         unnest(range(len(words) - width + 1)) AS place,
         unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)])
           AS phrase
  FROM worded, widths
  WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
  SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.width)) AS place
  FROM phrases d JOIN phrases i USING (phrase)
  WHERE i.is_item AND NOT d.is_item
), totals AS (
  SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM hits
  GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item

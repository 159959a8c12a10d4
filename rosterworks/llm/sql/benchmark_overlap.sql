WITH texts AS (
  SELECT kind, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark)),
windows AS (
  SELECT id AS item_id, hash(words) AS wording, least(len(words), 10) AS size,
    unnest([{'item_start': at_word, 'passage': array_to_string(words[at_word + 1:at_word + size], ' ')}
      FOR at_word IN range(len(words) - size + 1)], recursive := true)
  FROM texts WHERE kind = 'item' AND len(words) > 0),
passages AS (
  SELECT id AS doc_id,
    unnest([{'text_start': at_word, 'passage': array_to_string(words[at_word + 1:at_word + size], ' ')}
      FOR at_word IN range(len(words) - size + 1)], recursive := true)
  FROM texts, (SELECT DISTINCT size FROM windows) WHERE kind = 'document'),
found AS (
  SELECT *, item_start - row_number() OVER (
    PARTITION BY doc_id, item_id, wording, text_start - item_start ORDER BY item_start) AS run
  FROM passages JOIN windows USING (passage)),
runs AS (
  SELECT doc_id, item_id, min(text_start) AS first_word, max(text_start + size) AS after_last
  FROM found GROUP BY doc_id, item_id, wording, text_start - item_start, run),
hits AS (
  SELECT doc_id, list_unique(flatten(list(range(first_word, after_last))))::BIGINT AS n_hit,
    list_sort(list_distinct(list(item_id::VARCHAR))) AS items,
    max(after_last - first_word) AS longest
  FROM runs GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
  coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  n_hit IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN hits ON doc_id = id WHERE kind = 'document'

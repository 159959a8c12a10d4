WITH parts AS (
  SELECT doc_id, coalesce(text, '') AS whole,
    regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
windows AS (
  SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
    unnest([words[first_word:first_word + 2] FOR first_word IN range(1, len(words) - 1)]) AS phrase
  FROM parts),
repeats AS (
  SELECT doc_id, list_unique(flatten(list([place, place + 1, place + 2])))::BIGINT AS covered
  FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
  length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)

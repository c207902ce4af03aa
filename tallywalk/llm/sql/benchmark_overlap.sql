WITH texts AS (
  SELECT is_item, id, regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), phrases AS (
  SELECT id AS item_id, least(len(words), 10) AS width,
         unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
  FROM texts WHERE is_item AND len(words) > 0
), numbered AS (
  SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts WHERE NOT is_item
), ahead AS (
  SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
  FROM numbered
), windows AS (
  SELECT doc_id, place, array_to_string(words[1:width], ' ') AS phrase
  FROM ahead JOIN (SELECT DISTINCT width FROM phrases) ON width <= len(words)
), hits AS (
  SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + width)) AS place
  FROM windows JOIN phrases USING (phrase)
), totals AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals ON id = doc_id
WHERE NOT is_item

"""DuckDB reference query for `queries.benchmark_overlaps`. It compares all shingles directly, without signatures."""

BENCHMARK_OVERLAPS = r"""
WITH texts AS (
    SELECT side, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION SELECT 'item', item_id, text FROM benchmark)),
shingles AS (
    SELECT DISTINCT side, id,
           unnest([array_to_string(words[start:start + 4], ' ') FOR start IN range(1, greatest(len(words) - 3, 2))])
               AS shingle
    FROM texts WHERE len(words) > 0),
items AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item')
SELECT document.id AS doc_id, items.id AS item_id, count(*)::INTEGER AS shared_shingles,
       size::INTEGER AS item_shingles, count(*) / size AS containment
FROM shingles document JOIN items USING (shingle)
WHERE document.side = 'document' GROUP BY document.id, items.id, size HAVING containment >= 0.8"""

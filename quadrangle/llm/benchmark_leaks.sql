WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id, shingle FROM (
        SELECT is_item, id,
               unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS shingle
        FROM split JOIN widths ON NOT is_item OR width = least(len(words), 5)
    )
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_item_shingles FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, count(*) AS n_shared, n_item_shingles, count(*) / n_item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, n_item_shingles
HAVING 100 * count(*) >= 80 * n_item_shingles

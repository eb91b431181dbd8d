-- For each different staged row: why it is rejected, or else whether one copy of it loads.
WITH judged AS MATERIALIZED (
    SELECT s.*, b.doc IS NOT NULL AS invalid
    FROM {{staged_rows}} s
    LEFT JOIN (SELECT DISTINCT table_name, doc FROM {{rule_breaches}} WHERE rule_family <> 'reference') b
        ON b.table_name = s.table_name AND b.doc = s.doc
),
needs AS MATERIALIZED (
    SELECT table_name, doc, row_id, parent, try_cast(doc ->> column_name AS BIGINT) AS parent_id
    FROM judged JOIN {{column_rules}} USING (table_name)
    WHERE parent IS NOT NULL AND (doc ->> column_name) IS NOT NULL
),
roots AS (
    SELECT table_name AS parent, min(row_id) AS parent_id
    FROM judged
    WHERE NOT invalid
      AND table_name IN ('event_category', 'venue', 'equipment', 'organizer', 'coordinator', 'student')
    GROUP BY table_name, coalesce(unique_key, row_id::VARCHAR)
),
events AS (
    SELECT table_name, row_id FROM judged WHERE table_name = 'campus_event' AND NOT invalid
    EXCEPT
    SELECT table_name, row_id FROM needs ANTI JOIN roots USING (parent, parent_id)
),
orphans AS (
    SELECT DISTINCT table_name, doc, true AS orphaned
    FROM needs ANTI JOIN (FROM roots UNION ALL FROM events) USING (parent, parent_id)
),
rejections AS (
    SELECT *, CASE WHEN invalid THEN 'invalid' WHEN orphaned THEN 'orphaned' END AS rejection
    FROM judged LEFT JOIN orphans USING (table_name, doc)
)
SELECT table_name, doc, row_id, n_rows, rejection,
       rejection IS NULL AND 1 = row_number() OVER (
           PARTITION BY table_name, rejection, coalesce(unique_key, concat(row_id, '/', member_id))
           ORDER BY row_id
       ) AS loads
FROM rejections

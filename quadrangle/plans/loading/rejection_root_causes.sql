WITH fates AS MATERIALIZED {{row_fates}},
loaded AS (SELECT table_name AS parent, row_id AS parent_id FROM fates WHERE loads),
blocked AS (
    SELECT parent, try_cast(doc ->> column_name AS BIGINT) AS parent_id, n_rows
    FROM fates JOIN {{column_rules}} USING (table_name)
    WHERE rejection = 'orphaned' AND parent IS NOT NULL AND (doc ->> column_name) IS NOT NULL
),
causes AS (
    SELECT table_name AS parent, row_id AS parent_id, min(coalesce(rejection, 'duplicate')) AS rejected_as
    FROM fates
    GROUP BY ALL
)
SELECT parent AS parent_table, parent_id, coalesce(rejected_as, 'absent') AS cause,
       sum(n_rows)::BIGINT AS orphaned_rows
FROM blocked ANTI JOIN loaded USING (parent, parent_id) LEFT JOIN causes USING (parent, parent_id)
GROUP BY ALL

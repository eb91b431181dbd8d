-- Counts every set of columns of every table. A set is the sum of its columns' bits.
WITH cells AS MATERIALIZED {{staged_cells}},
sets AS (SELECT table_name, unnest(range(1, 2 * max(bit))) AS members FROM cells GROUP BY table_name),
combinations AS (
    SELECT table_name, members, array_to_string(list_sort(list(column_name)), ',') AS column_names,
           list_sort(list(concat(bit, ':', value))) AS combination
    FROM cells JOIN sets USING (table_name)
    WHERE bit & members > 0
    GROUP BY table_name, members, row_no
),
near AS MATERIALIZED (
    SELECT table_name, members, column_names, count(*) AS n_rows, count(*) - count(DISTINCT combination) AS surplus_rows
    FROM combinations
    GROUP BY ALL
    HAVING 20 * surplus_rows <= n_rows
)
SELECT table_name, column_names, n_rows, surplus_rows, surplus_rows / n_rows AS violation_rate
FROM near k
WHERE NOT EXISTS (
    FROM near s WHERE s.table_name = k.table_name AND s.members <> k.members AND s.members & k.members = s.members
)

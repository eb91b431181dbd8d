WITH cells AS MATERIALIZED {{staged_cells}},
parents AS (
    SELECT table_name AS parent_table, column_name AS parent_column, type, count(DISTINCT value) AS n_values
    FROM cells
    GROUP BY ALL
    HAVING 20 * (count(*) - count(DISTINCT coalesce(value, 'null'))) <= count(*)
),
held AS (SELECT DISTINCT table_name AS parent_table, column_name AS parent_column, value, value AS found FROM cells)
SELECT table_name AS child_table, column_name AS child_column, parent_table, parent_column, count(*) AS child_rows,
       count(*) - count(found) AS missing_rows, missing_rows / child_rows AS violation_rate,
       count(DISTINCT found) / n_values AS parent_coverage
FROM cells JOIN parents USING (type) LEFT JOIN held USING (parent_table, parent_column, value)
WHERE value IS NOT NULL AND table_name <> parent_table
GROUP BY table_name, column_name, parent_table, parent_column, n_values
HAVING 20 * missing_rows <= child_rows

-- Every cell of the lines for the five targets; column_type is null if it names no cell column.
WITH cells AS (
    SELECT line_id, target_table, unnest(cells) AS cell, generate_subscripts(cells, 1)::INT AS cell_position
    FROM {{feed_lines}} SEMI JOIN {{cell_columns}} USING (target_table)
)
SELECT *, cell_position = min(cell_position) OVER (PARTITION BY line_id, column_name) AS is_first
FROM (SELECT *, cell.name AS cell_name, lower(cell.name) AS column_name, cell.value AS raw_value FROM cells)
LEFT JOIN {{cell_columns}} USING (target_table, column_name)

-- Each ticket line with a map from its cells' names to their text.
SELECT l.*, coalesce(sent, MAP {}) AS sent
FROM {{feed_lines}} l
LEFT JOIN (
    SELECT line_id, map_from_entries(list((column_name, raw_value))) AS sent
    FROM {{feed_cells}}
    WHERE is_first AND column_type IS NOT NULL
    GROUP BY ALL
) USING (line_id)
WHERE target_table = 'registration'

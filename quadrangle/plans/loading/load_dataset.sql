SELECT table_name,
       coalesce(sum(n_rows), 0)::BIGINT AS offered_rows,
       count(*) FILTER (loads) AS loaded_rows,
       coalesce(sum(n_rows) FILTER (rejection = 'invalid'), 0)::BIGINT AS invalid_rows,
       coalesce(sum(n_rows) FILTER (rejection = 'orphaned'), 0)::BIGINT AS orphaned_rows,
       coalesce(sum(n_rows - loads::INT) FILTER (rejection IS NULL), 0)::BIGINT AS duplicate_rows
FROM {{stored_table_names}} LEFT JOIN {{row_fates}} USING (table_name)
GROUP BY ALL

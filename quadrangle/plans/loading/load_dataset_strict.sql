WITH staged AS MATERIALIZED {{staged_rows}},
violations AS (
    SELECT DISTINCT table_name, rule_family, doc, n_rows FROM {{rule_breaches}}
    UNION ALL
    SELECT table_name, 'primary_key', doc, n_rows FROM staged
    WHERE row_id IS NOT NULL AND (member_id IS NOT NULL OR (doc ->> 'kind') IS NULL)
    QUALIFY sum(n_rows) OVER (PARTITION BY table_name, row_id, member_id) > 1
    UNION ALL
    SELECT table_name, 'unique', doc, n_rows FROM staged
    WHERE unique_key IS NOT NULL
    QUALIFY sum(n_rows) OVER (PARTITION BY table_name, unique_key) > 1
),
report AS (
    SELECT table_name, unnest(
        ['required', 'length', 'range', 'status', 'time', 'primary_key', 'unique', 'reference']
    ) AS rule_family
    FROM {{stored_table_names}}
)
SELECT table_name, rule_family, coalesce(sum(n_rows), 0)::BIGINT AS violating_rows,
       sum(count(n_rows)) OVER () = 0 AS published
FROM report LEFT JOIN violations USING (table_name, rule_family)
GROUP BY table_name, rule_family

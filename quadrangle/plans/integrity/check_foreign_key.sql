SELECT table_name, column_name, try_cast(value AS BIGINT) AS missing_id, sum(n_rows)::BIGINT AS n_rows
FROM {{rule_breaches}}
WHERE rule_family = 'reference'
GROUP BY ALL

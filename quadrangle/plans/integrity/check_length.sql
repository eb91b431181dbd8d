SELECT table_name, column_name, row_id, member_id, sum(n_rows)::BIGINT AS n_rows
FROM {{rule_breaches}}
WHERE rule_family = 'length'
GROUP BY ALL

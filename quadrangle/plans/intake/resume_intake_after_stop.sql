SELECT target_table, batch_id, count(*) AS n_lines, outcome, min(new_id) AS first_id, max(new_id) AS last_id
FROM {{decided_lines}}
GROUP BY ALL

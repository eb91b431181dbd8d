SELECT table_name, row_id, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_versions
FROM {{staged_rows}}
WHERE table_name NOT IN ('event_coordinator', 'event_volunteer', 'event_equipment')
GROUP BY ALL
HAVING sum(n_rows) > 1

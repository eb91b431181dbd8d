WITH pairs AS (
    SELECT table_name, row_id AS event_id, member_id, n_rows AS staged, 0 AS offered FROM {{staged_rows}}
    UNION ALL
    SELECT target_table, event_id, student_id, 0, 1 FROM {{feed_lines}} WHERE target_table = 'event_volunteer'
)
SELECT table_name, event_id, member_id,
       sum(staged)::BIGINT AS staged_rows, sum(offered)::BIGINT AS offered_lines
FROM pairs
WHERE event_id IS NOT NULL AND member_id IS NOT NULL
GROUP BY ALL
HAVING sum(staged + offered) > 1

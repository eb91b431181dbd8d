WITH marked AS (
    SELECT *, submitted_at > INTERVAL 30 MINUTE
              + lag(submitted_at) OVER (PARTITION BY student_id ORDER BY submitted_at) AS is_start
    FROM {{feed_lines}}
    WHERE student_id IS NOT NULL AND submitted_at IS NOT NULL AND target_table <> 'campus_event'
)
SELECT student_id, min(submitted_at) AS session_start, max(submitted_at) AS session_end, count(*) AS n_lines,
       count(*) FILTER (target_table = 'registration') AS ticket_lines
FROM (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY student_id ORDER BY submitted_at) AS visit
    FROM marked
)
GROUP BY student_id, visit

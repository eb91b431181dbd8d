SELECT table_name, event_id, student_id, staged_rows, offered_lines
FROM (
    SELECT 'feedback' AS table_name, * FROM {{check_one_feedback}}
    UNION ALL BY NAME
    SELECT *, member_id AS student_id FROM {{check_composite_key}}
)
WHERE staged_rows > 0 AND offered_lines > 0

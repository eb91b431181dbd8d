SELECT event_id, student_id, line_id, int_value AS rating,
       count(*) OVER (PARTITION BY event_id, student_id) AS attempts
FROM {{feed_lines}}
JOIN {{coerce_types}} USING (line_id)
ANTI JOIN feedback USING (event_id, student_id)
WHERE target_table = 'feedback' AND int_value BETWEEN 1 AND 5 AND event_id IS NOT NULL AND student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id, student_id ORDER BY submitted_at NULLS LAST, line_id) = 1

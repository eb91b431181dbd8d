SELECT event_id, student_id, count(feedback_id) AS staged_rows, count(line_id) AS offered_lines,
       min(feedback_id) AS first_feedback_id
FROM (FROM feedback UNION ALL BY NAME FROM {{feed_lines}} WHERE target_table = 'feedback')
WHERE event_id IS NOT NULL AND student_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

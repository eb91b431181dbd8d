SELECT t.line_id AS ticket_line_id, f.line_id AS feedback_line_id, event_id, student_id,
       t.submitted_at AS booked_at, f.submitted_at AS rated_at
FROM {{feed_lines}} t JOIN {{feed_lines}} f USING (event_id, student_id)
WHERE t.target_table = 'registration' AND f.target_table = 'feedback'
  AND f.submitted_at BETWEEN t.submitted_at AND t.submitted_at + INTERVAL 720 HOUR

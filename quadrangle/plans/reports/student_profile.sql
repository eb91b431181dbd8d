SELECT * RENAME (rating AS feedback_rating, comment AS feedback_comment)
FROM {{student_tickets}} LEFT JOIN feedback USING (student_id, event_id)

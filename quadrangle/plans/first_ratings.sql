SELECT event_id, student_id, arg_min(rating, feedback_id) AS rating
FROM feedback
WHERE rating BETWEEN 1 AND 5
GROUP BY ALL

SELECT feedback_id, event_id, student_id, rating, if(has_ticket, 'not_attended', 'no_ticket') AS reason
FROM feedback
ANTI JOIN {{attendances}} USING (event_id, student_id)
LEFT JOIN (SELECT DISTINCT event_id, student_id, true AS has_ticket FROM registration)
    USING (event_id, student_id)
WHERE event_id IS NOT NULL AND student_id IS NOT NULL

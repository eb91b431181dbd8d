SELECT registration_id, student_id, event_id, ticket_status, feedback_id, feedback_rating
FROM {{student_profile}}
WHERE registration_id IS NOT NULL

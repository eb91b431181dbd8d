SELECT DISTINCT event_id, student_id
FROM {{classified_tickets}}
WHERE status = 'attended' AND event_id IS NOT NULL AND student_id IS NOT NULL

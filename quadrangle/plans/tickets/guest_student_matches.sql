SELECT registration_id, event_id, address AS email, min(s.student_id) AS student_id,
       count(*) AS matching_students
FROM {{classified_tickets}} t JOIN student s ON lower(trim(s.email, ' ')) = t.address
WHERE t.student_id IS NULL
GROUP BY ALL

SELECT event_id, count(registration_id) AS tickets,
       count(*) FILTER (status = 'pending') AS pending,
       count(*) FILTER (status = 'confirmed') AS confirmed,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       count(*) FILTER (status = 'attended') AS attended,
       tickets - pending - confirmed - cancelled - attended AS other_status,
       count(registration_id) - count(student_id) AS guest_tickets,
       count(DISTINCT student_id) AS students,
       attended / nullif(pending + confirmed + attended, 0) AS attendance_rate
FROM campus_event LEFT JOIN {{classified_tickets}} USING (event_id)
GROUP BY event_id

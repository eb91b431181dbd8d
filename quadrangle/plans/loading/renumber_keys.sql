SELECT r.registration_id AS old_registration_id,
       row_number() OVER (ORDER BY r.registration_id) AS registration_id,
       e.new_id AS event_id,
       s.new_id AS student_id
FROM registration r
LEFT JOIN (SELECT event_id, row_number() OVER (ORDER BY event_id) AS new_id FROM campus_event) e
    USING (event_id)
LEFT JOIN (SELECT student_id, row_number() OVER (ORDER BY student_id) AS new_id FROM student) s
    USING (student_id)

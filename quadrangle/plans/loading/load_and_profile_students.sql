-- A stored text keeps as many characters as fit its limit, those beyond U+FFFF taking two units.
WITH loaded AS MATERIALIZED (SELECT table_name, row_id FROM {{row_fates}} WHERE loads),
students AS (FROM student WHERE student_id IN (SELECT row_id FROM loaded WHERE table_name = 'student')),
tickets AS (
    FROM registration WHERE registration_id IN (SELECT row_id FROM loaded WHERE table_name = 'registration')
),
ratings AS (FROM feedback WHERE feedback_id IN (SELECT row_id FROM loaded WHERE table_name = 'feedback'))
SELECT student_id,
       left(name, 100 - len(regexp_extract_all(name, '[\x{10000}-\x{10FFFF}]'))) AS student_name,
       left(email, 100) AS student_email,
       left(major, 100 - len(regexp_extract_all(major, '[\x{10000}-\x{10FFFF}]'))) AS major,
       year, registration_id, registration_date, left(ticket_status, 20) AS ticket_status, price,
       event_id, left(title, 200 - len(regexp_extract_all(title, '[\x{10000}-\x{10FFFF}]'))) AS event_title,
       category_id, organizer_id, scheduled_start, scheduled_end, duration_minutes,
       feedback_id, rating AS feedback_rating, comment AS feedback_comment
FROM students
LEFT JOIN tickets USING (student_id)
LEFT JOIN {{timed_events}} USING (event_id)
LEFT JOIN ratings USING (event_id, student_id)

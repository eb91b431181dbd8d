WITH accounts AS (
    SELECT student_id,
           min(student_id) OVER (PARTITION BY lower(trim(name, ' ')), lower(trim(email, ' '))) AS kept_student_id
    FROM student
    WHERE name IS NOT NULL AND email LIKE '%@%'
)
SELECT *,
       (SELECT count(*) FROM registration WHERE student_id = a.student_id) AS tickets,
       (SELECT count(*) FROM feedback WHERE student_id = a.student_id) AS feedbacks,
       (SELECT count(*) FROM survey_response WHERE student_id = a.student_id) AS surveys,
       (SELECT count(*) FROM event_assignment WHERE student_id = a.student_id AND kind = 'volunteer')
           AS volunteer_rows
FROM accounts a
WHERE student_id <> kept_student_id

WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT student_id, lower(trim(email, ' ')) AS address
    FROM (SELECT student_id, email FROM student UNION ALL SELECT student_id, external_email FROM registration)
    SEMI JOIN student USING (student_id)
    WHERE email LIKE '%@%'
),
reach AS (
    SELECT student_id, student_id AS reached FROM student
    UNION
    SELECT r.student_id, b.student_id
    FROM reach r JOIN uses a ON a.student_id = r.reached JOIN uses b USING (address)
)
SELECT student_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL

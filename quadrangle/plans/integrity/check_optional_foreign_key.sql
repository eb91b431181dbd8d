SELECT 'registration' AS table_name, 'student_id' AS column_name, student_id AS missing_id, count(*) AS n_rows
FROM registration ANTI JOIN student USING (student_id)
WHERE student_id IS NOT NULL
GROUP BY student_id

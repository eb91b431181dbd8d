SELECT * RENAME (name AS student_name, email AS student_email) FROM student

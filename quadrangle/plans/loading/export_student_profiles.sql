SELECT year, count(*) AS profile_rows, count(DISTINCT student_id) AS students,
       count(DISTINCT registration_id) AS tickets, count(feedback_id) AS rows_with_feedback
FROM {{student_profile}}
GROUP BY ALL

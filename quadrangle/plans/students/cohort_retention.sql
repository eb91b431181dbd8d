WITH dated AS (
    SELECT student_id, registration_date,
           date_trunc('month', min(registration_date) OVER (PARTITION BY student_id))::DATE AS cohort_month
    FROM registration
    WHERE student_id IS NOT NULL AND registration_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, registration_date)::INT AS months_since,
       count(DISTINCT student_id) AS active_students, cohort_size, active_students / cohort_size AS retention
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT student_id) AS cohort_size FROM dated GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

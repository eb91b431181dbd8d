WITH booked AS (
    SELECT student_id, count(registration_id) AS tickets, max(registration_date) AS last_registration,
           count(DISTINCT event_id) FILTER (status = 'attended') AS events_attended,
           coalesce(sum(price) FILTER (is_paid AND price > 0), 0)::DECIMAL(20, 2) AS spent
    FROM student LEFT JOIN {{classified_tickets}} USING (student_id)
    GROUP BY ALL
)
SELECT *,
       (SELECT count(DISTINCT event_id) FROM feedback WHERE student_id = b.student_id) AS events_rated,
       (SELECT count(DISTINCT survey_id) FROM survey_response WHERE student_id = b.student_id) AS surveys,
       (SELECT count(DISTINCT event_id) FROM event_assignment
        WHERE student_id = b.student_id AND kind = 'volunteer') AS events_volunteered
FROM booked b

-- The profile of what a full load stores of the next snapshot.
WITH loaded AS MATERIALIZED {{next_loaded_rows}}
FROM (
    WITH student AS (
        SELECT student_id, stored_name AS name, left(email, 100) AS email,
               left(major, 100 - len(regexp_extract_all(major, '[\x{10000}-\x{10FFFF}]'))) AS major, year
        FROM next_student JOIN loaded USING (student_id) WHERE table_name = 'student'
    ),
    registration AS (
        SELECT * REPLACE (left(ticket_status, 20) AS ticket_status) FROM next_registration
        WHERE registration_id IN (SELECT row_id FROM loaded WHERE table_name = 'registration')
    ),
    campus_event AS (
        SELECT event_id, stored_title AS title, doc ->> 'description' AS description,
               category_id, venue_id, organizer_id,
               (doc ->> 'scheduled_start')::TIMESTAMP AS scheduled_start,
               (doc ->> 'scheduled_end')::TIMESTAMP AS scheduled_end
        FROM loaded WHERE table_name = 'campus_event'
    ),
    feedback AS (
        SELECT row_id AS feedback_id, event_id, student_id, rating, doc ->> 'comment' AS comment
        FROM loaded WHERE table_name = 'feedback'
    )
    FROM {{student_profile}}
)

SELECT s.*, r.* EXCLUDE (event_id, student_id, external_name, external_email), e.*
FROM {{student_directory}} s
LEFT JOIN registration r USING (student_id)
LEFT JOIN (SELECT * EXCLUDE (description, venue_id) RENAME (title AS event_title) FROM {{timed_events}}) e
    ON e.event_id = r.event_id

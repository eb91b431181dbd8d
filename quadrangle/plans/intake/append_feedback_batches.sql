SELECT new_id AS feedback_id, line_id, event_id, student_id,
       stored['rating']::INT AS rating, stored['comment'] AS comment
FROM {{decided_lines}}
WHERE target_table = 'feedback' AND outcome = 'accepted'

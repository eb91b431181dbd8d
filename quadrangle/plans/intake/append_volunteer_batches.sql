SELECT event_id, student_id, line_id,
       stored['hours_worked']::DECIMAL(5, 2) AS hours_worked, stored['role'] AS role
FROM {{decided_lines}}
WHERE target_table = 'event_volunteer' AND outcome = 'accepted'

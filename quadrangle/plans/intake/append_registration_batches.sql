SELECT new_id AS registration_id, line_id, event_id, student_id,
       stored['external_name'] AS external_name,
       stored['external_email'] AS external_email,
       stored['registration_date']::DATE AS registration_date,
       stored['ticket_status'] AS ticket_status,
       stored['price']::DECIMAL(10, 2) AS price
FROM {{decided_lines}}
WHERE target_table = 'registration' AND outcome = 'accepted'

SELECT line_id, coalesce(fault, 'accepted') AS outcome, event_id, student_id,
       if(fault IS NULL, stored['registration_date'], NULL)::DATE AS registration_date,
       if(fault IS NULL, stored['ticket_status'], NULL) AS ticket_status,
       if(fault IS NULL, stored['price'], NULL)::DECIMAL(10, 2) AS price
FROM {{judged_lines}}
WHERE target_table = 'registration'

SELECT line_id, batch_id, event_id, student_id,
       sent['external_name'] AS external_name, sent['external_email'] AS external_email,
       sent['registration_date'] AS registration_date, sent['ticket_status'] AS ticket_status,
       sent['price'] AS price
FROM {{ticket_cells}}

SELECT line_id, batch_id, event_id, student_id,
       sent['external_name'] AS external_name, sent['external_email'] AS external_email,
       if(map_contains(sent, 'registration_date'), sent['registration_date'], received_at::DATE::VARCHAR)
           AS registration_date,
       if(map_contains(sent, 'ticket_status'), sent['ticket_status'], 'Pending') AS ticket_status,
       if(map_contains(sent, 'price'), sent['price'], '0.00') AS price
FROM {{ticket_cells}}

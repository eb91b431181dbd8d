SELECT event_id, total_registrations AS total_before, (total_registrations + count(line_id))::INT AS total_after
FROM {{event_ticket_totals}} LEFT JOIN {{append_registration_batches}} USING (event_id)
GROUP BY event_id, total_registrations

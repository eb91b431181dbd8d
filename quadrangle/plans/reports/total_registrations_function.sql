WITH ids AS (
    SELECT event_id FROM campus_event
    UNION SELECT event_id FROM registration
    UNION SELECT event_id FROM feedback
    UNION SELECT NULL
)
SELECT event_id, coalesce(tickets, 0)::INT AS total_registrations
FROM ids LEFT JOIN {{ticket_counts}} USING (event_id)

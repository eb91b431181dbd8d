SELECT e.*, coalesce(tickets, 0)::INT AS total_registrations
FROM {{timed_events}} e LEFT JOIN {{ticket_counts}} USING (event_id)

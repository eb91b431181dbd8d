SELECT * FROM registration
WHERE event_id = (SELECT event_id FROM {{ticket_counts}} ORDER BY tickets DESC, event_id LIMIT 1)

SELECT event_id, student_id, coalesce(hours, 0)::DECIMAL(5, 2) AS credited_hours, hours IS NOT NULL AS is_reported
FROM {{volunteer_shifts}}

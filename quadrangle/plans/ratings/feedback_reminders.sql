SELECT student_id, email, count(*) AS owed_events,
       first(event_id ORDER BY scheduled_end DESC, event_id) AS latest_event_id
FROM {{attendances}}
ANTI JOIN feedback USING (event_id, student_id)
JOIN campus_event USING (event_id)
JOIN student USING (student_id)
WHERE scheduled_end < TIMESTAMP '2025-09-01'
GROUP BY ALL

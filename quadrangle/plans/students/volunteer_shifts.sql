SELECT event_id, student_id, max(hours_worked) AS hours
FROM event_assignment
WHERE kind = 'volunteer' AND event_id IS NOT NULL AND student_id IS NOT NULL
GROUP BY ALL

WITH expected AS (
    FROM (
        SELECT student_id, event_id FROM {{classified_tickets}} WHERE is_active
        UNION SELECT student_id, event_id FROM event_assignment WHERE kind = 'volunteer'
    )
    JOIN campus_event USING (event_id)
    WHERE scheduled_end > scheduled_start
)
SELECT student_id, a.event_id, b.event_id AS other_event_id,
       greatest(a.scheduled_start, b.scheduled_start) AS overlap_start,
       least(a.scheduled_end, b.scheduled_end) AS overlap_end
FROM expected a JOIN expected b USING (student_id)
WHERE a.event_id < b.event_id AND overlap_start < overlap_end

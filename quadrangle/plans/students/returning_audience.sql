WITH visits AS (
    SELECT event_id, organizer_id,
           rank() OVER (PARTITION BY student_id, organizer_id ORDER BY scheduled_start) AS visit
    FROM {{attendances}} JOIN campus_event USING (event_id)
    WHERE organizer_id IS NOT NULL AND scheduled_start IS NOT NULL
)
SELECT event_id, organizer_id, count(*) AS attendees, count(*) FILTER (visit = 1) AS new_attendees,
       count(*) FILTER (visit > 1) AS returning_attendees
FROM visits
GROUP BY ALL

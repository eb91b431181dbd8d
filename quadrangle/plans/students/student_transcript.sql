WITH transcripts AS (
    SELECT student_id, sum(duration_minutes)::BIGINT AS minutes,
           list({event_id: event_id, title: title, duration_minutes: duration_minutes, rating: rating}
                ORDER BY scheduled_start, event_id) AS entries
    FROM {{attendances}}
    JOIN {{timed_events}} USING (event_id)
    LEFT JOIN {{first_ratings}} USING (event_id, student_id)
    WHERE scheduled_end > scheduled_start
    GROUP BY ALL
)
SELECT student_id, name AS student_name, coalesce(entries, []) AS attended, coalesce(minutes, 0) AS total_minutes
FROM student LEFT JOIN transcripts USING (student_id)

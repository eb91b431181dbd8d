WITH appended AS (
    SELECT new_id AS event_id, line_id, stored['title'] AS title, stored['description'] AS description,
           category_id, venue_id, organizer_id,
           stored['scheduled_start']::TIMESTAMP AS scheduled_start,
           stored['scheduled_end']::TIMESTAMP AS scheduled_end
    FROM {{decided_lines}}
    WHERE target_table = 'campus_event' AND outcome = 'accepted'
)
SELECT *, date_diff('minute', date_trunc('minute', scheduled_start), date_trunc('minute', scheduled_end))::INT
          AS duration_minutes
FROM appended

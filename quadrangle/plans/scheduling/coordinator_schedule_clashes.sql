WITH duties AS (
    FROM (SELECT DISTINCT coordinator_id, event_id FROM event_assignment WHERE kind = 'coordinator')
    JOIN campus_event USING (event_id)
    WHERE scheduled_end > scheduled_start
)
SELECT coordinator_id, a.event_id, b.event_id AS other_event_id,
       greatest(a.scheduled_start, b.scheduled_start) AS overlap_start,
       least(a.scheduled_end, b.scheduled_end) AS overlap_end
FROM duties a JOIN duties b USING (coordinator_id)
WHERE a.event_id < b.event_id AND overlap_start < overlap_end

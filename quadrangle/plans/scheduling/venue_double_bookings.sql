WITH bookings AS (FROM campus_event WHERE scheduled_end > scheduled_start)
SELECT a.event_id, b.event_id AS other_event_id, venue_id,
       greatest(a.scheduled_start, b.scheduled_start) AS overlap_start,
       least(a.scheduled_end, b.scheduled_end) AS overlap_end
FROM bookings a JOIN bookings b USING (venue_id)
WHERE a.event_id < b.event_id AND overlap_start < overlap_end

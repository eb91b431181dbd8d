WITH seats AS (
    SELECT event_id, count(*) AS n FROM registration
    WHERE lower(rtrim(ticket_status, ' ')) IN ('pending', 'confirmed', 'attended')
    GROUP BY event_id
),
bookings AS MATERIALIZED (
    SELECT event_id, venue_id, capacity, scheduled_start AS since, scheduled_end AS until,
           coalesce(n, 0) AS seats_needed
    FROM campus_event JOIN venue USING (venue_id) LEFT JOIN seats USING (event_id)
    WHERE scheduled_end > scheduled_start
),
meetings AS MATERIALIZED (
    SELECT b.event_id, o.venue_id, count(*) AS n
    FROM bookings b JOIN bookings o ON o.since < b.until AND b.since < o.until
    GROUP BY ALL
),
fitting AS (
    SELECT b.event_id, v.venue_id AS suggested_venue_id, v.capacity AS suggested_capacity
    FROM bookings b
    JOIN venue v ON v.capacity >= greatest(b.seats_needed, 1)
    ANTI JOIN meetings m ON m.event_id = b.event_id AND m.venue_id = v.venue_id
    QUALIFY 1 = row_number() OVER (PARTITION BY b.event_id ORDER BY v.capacity, v.venue_id)
)
SELECT event_id, venue_id, seats_needed, coalesce(capacity > 0 AND seats_needed > capacity, false) AS oversold,
       n > 1 AS double_booked, suggested_venue_id, suggested_capacity
FROM bookings JOIN meetings USING (event_id, venue_id) LEFT JOIN fitting USING (event_id)
WHERE oversold OR double_booked

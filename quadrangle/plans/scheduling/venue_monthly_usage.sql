WITH minutes AS (
    SELECT venue_id, event_id, unnest(range(
        date_trunc('minute', scheduled_start), date_trunc('minute', scheduled_end), INTERVAL 1 MINUTE
    )) AS occupied
    FROM campus_event SEMI JOIN venue USING (venue_id)
    WHERE scheduled_end > scheduled_start
)
SELECT venue_id, date_trunc('month', occupied)::DATE AS month_start, count(DISTINCT event_id) AS n_events,
       count(*) AS booked_minutes, count(DISTINCT occupied) AS busy_minutes
FROM minutes
GROUP BY ALL

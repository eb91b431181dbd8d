-- The totals and ranks of the events among the rows named "loaded".
WITH hosts AS (SELECT organizer_id, stored_name AS organizer_name FROM loaded WHERE table_name = 'organizer'),
events AS (SELECT event_id, stored_title, organizer_id FROM loaded WHERE table_name = 'campus_event'),
tickets AS (SELECT event_id, count(*) AS n FROM loaded WHERE table_name = 'registration' GROUP BY ALL),
ratings AS (
    SELECT event_id, count(*) AS n, (sum(rating) // count(*))::INT AS average_rating
    FROM loaded WHERE table_name = 'feedback' GROUP BY ALL
)
SELECT event_id, stored_title AS title, organizer_name, coalesce(tickets.n, 0)::INT AS total_registrations,
       coalesce(ratings.n, 0)::INT AS total_feedbacks, average_rating,
       if(average_rating IS NULL, NULL, rank() OVER (ORDER BY average_rating DESC NULLS LAST)) AS rate_rank
FROM events JOIN hosts USING (organizer_id) LEFT JOIN tickets USING (event_id) LEFT JOIN ratings USING (event_id)

WITH sales AS (
    SELECT organizer_id, count(*) AS tickets, count(*) FILTER (status = 'attended') AS attended,
           sum(price) FILTER (price > 0 AND is_paid) AS revenue
    FROM {{classified_tickets}} JOIN campus_event USING (event_id)
    GROUP BY ALL
),
scores AS (
    SELECT organizer_id, sum(ratings)::BIGINT AS ratings, sum(stars) / sum(ratings) AS mean_rating
    FROM {{event_ratings}}
    GROUP BY ALL
)
SELECT organizer_id, name AS organizer_name,
       (SELECT count(*) FROM campus_event WHERE organizer_id = o.organizer_id) AS n_events,
       coalesce(tickets, 0) AS tickets, coalesce(attended, 0) AS attended,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS revenue, coalesce(ratings, 0) AS ratings, mean_rating
FROM organizer o LEFT JOIN sales USING (organizer_id) LEFT JOIN scores USING (organizer_id)

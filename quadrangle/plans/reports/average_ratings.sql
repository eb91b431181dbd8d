SELECT event_id, trunc(avg(rating))::INT AS average_rating FROM feedback WHERE event_id IS NOT NULL GROUP BY ALL

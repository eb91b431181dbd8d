-- Each event that has a rating from 1 to 5, with their number, sum and mean.
SELECT *, stars / ratings AS mean_rating
FROM campus_event
JOIN (
    SELECT event_id, count(*) AS ratings, sum(rating) AS stars
    FROM feedback
    WHERE rating BETWEEN 1 AND 5
    GROUP BY ALL
) USING (event_id)

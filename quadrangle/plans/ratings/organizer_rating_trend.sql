SELECT event_id, organizer_id, row_number() OVER previous AS event_number, mean_rating,
       sum(stars) OVER previous / sum(ratings) OVER previous AS previous_mean
FROM {{event_ratings}}
WHERE organizer_id IS NOT NULL AND scheduled_start IS NOT NULL
WINDOW previous AS (
    PARTITION BY organizer_id ORDER BY scheduled_start, event_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)

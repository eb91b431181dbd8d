WITH afterwards AS (
    SELECT event_id, trunc(avg(rating))::INT AS average_after, count(line_id) AS new_feedbacks
    FROM (FROM feedback UNION ALL BY NAME FROM {{append_feedback_batches}})
    JOIN campus_event USING (event_id)
    JOIN organizer USING (organizer_id)
    GROUP BY ALL
)
SELECT a.event_id, AverageRating AS average_before, RateRank AS rank_before, average_after,
       rank() OVER (ORDER BY average_after DESC NULLS LAST) AS rank_after, new_feedbacks
FROM afterwards a LEFT JOIN {{event_ranking}} USING (event_id)

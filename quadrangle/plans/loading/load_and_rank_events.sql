-- A stored text keeps as many characters as fit its limit, those beyond U+FFFF taking two units.
WITH loaded AS MATERIALIZED (SELECT table_name, row_id FROM {{row_fates}} WHERE loads),
rated AS (
    SELECT event_id AS Event_id,
           left(title, 200 - len(regexp_extract_all(title, '[\x{10000}-\x{10FFFF}]'))) AS EventName,
           organizer_id,
           left(name, 100 - len(regexp_extract_all(name, '[\x{10000}-\x{10FFFF}]'))) AS OrganizerName,
           (sum(rating) // count(*))::INT AS AverageRating,
           count(*)::INT AS TotalFeedbacks
    FROM feedback JOIN campus_event USING (event_id) JOIN organizer USING (organizer_id)
    WHERE feedback_id IN (SELECT row_id FROM loaded WHERE table_name = 'feedback')
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY AverageRating DESC) AS RateRank FROM rated

WITH RECURSIVE visits AS MATERIALIZED (
    SELECT student_id, event_id, scheduled_start
    FROM {{attendances}} JOIN campus_event USING (event_id)
    WHERE scheduled_start >= DATE '2025-02-03'
    QUALIFY scheduled_start::DATE - min(scheduled_start::DATE) OVER () <= 27
),
steps AS MATERIALIZED (
    SELECT DISTINCT a.event_id, b.event_id AS next_event_id
    FROM visits a JOIN visits b ON a.student_id = b.student_id AND b.scheduled_start > a.scheduled_start
),
chains AS (
    SELECT event_id, 0 AS hops FROM visits
    WHERE scheduled_start::DATE = (SELECT min(scheduled_start)::DATE FROM visits)
    UNION
    SELECT next_event_id, hops + 1 FROM chains JOIN steps USING (event_id)
)
SELECT student_id, min(hops) AS hops, min(scheduled_start) AS first_contact
FROM visits JOIN chains USING (event_id)
GROUP BY ALL

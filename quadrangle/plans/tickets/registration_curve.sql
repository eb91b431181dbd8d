WITH days AS (
    SELECT event_id, (scheduled_start::DATE - registration_date)::INT AS days_before, count(*) AS tickets
    FROM registration JOIN campus_event USING (event_id)
    WHERE days_before IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(tickets) OVER so_far::BIGINT AS cumulative_tickets,
       sum(tickets) OVER so_far / sum(tickets) OVER (PARTITION BY event_id) AS cumulative_share
FROM days
WINDOW so_far AS (PARTITION BY event_id ORDER BY days_before DESC)

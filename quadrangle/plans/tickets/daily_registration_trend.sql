WITH sold AS (
    SELECT category_id, registration_date, count(*) AS n
    FROM registration JOIN campus_event USING (event_id)
    WHERE category_id IS NOT NULL AND registration_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT category_id,
           unnest(generate_series(min(registration_date), max(registration_date), INTERVAL 1 DAY))::DATE
               AS registration_date
    FROM sold
    GROUP BY category_id
)
SELECT *, sum(tickets) OVER (series ROWS 6 PRECEDING) / 7 AS average_7d,
       tickets - lag(tickets, 7) OVER series AS week_change
FROM (
    SELECT category_id, registration_date, coalesce(n, 0) AS tickets
    FROM calendar LEFT JOIN sold USING (category_id, registration_date)
)
WINDOW series AS (PARTITION BY category_id ORDER BY registration_date)

WITH totals AS (
    SELECT (year(scheduled_start) - if(month(scheduled_start) >= 9, 0, 1))::INT AS academic_year, student_id,
           count(*) AS n_events, count(*) - count(hours) AS unreported_events,
           coalesce(sum(hours), 0)::DECIMAL(15, 2) AS total_hours
    FROM {{volunteer_shifts}} JOIN campus_event USING (event_id) SEMI JOIN student USING (student_id)
    WHERE scheduled_start IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY academic_year ORDER BY total_hours DESC) AS hours_rank FROM totals

WITH latest AS (
    SELECT event_id, student_id, line_id, decimal_value::DECIMAL(5, 2) AS reported
    FROM {{feed_lines}}
    JOIN (FROM {{coerce_types}} WHERE column_name = 'hours_worked' AND decimal_value IS NOT NULL) USING (line_id)
    SEMI JOIN campus_event USING (event_id)
    SEMI JOIN student USING (student_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id, student_id ORDER BY submitted_at DESC NULLS LAST, line_id DESC
    )
)
SELECT event_id, student_id, coalesce(reported, hours) AS hours_worked,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN existed THEN 'updated' ELSE 'inserted' END AS action,
       line_id
FROM (SELECT *, true AS existed FROM {{volunteer_shifts}}) FULL JOIN latest USING (event_id, student_id)

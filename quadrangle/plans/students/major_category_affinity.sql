WITH cells AS (
    SELECT nullif(lower(trim(major, ' ')), '') AS major, category_id, count(*) AS attendances
    FROM {{attendances}} JOIN student USING (student_id) JOIN campus_event USING (event_id)
    WHERE category_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (attendances / sum(attendances) OVER (PARTITION BY major))
          / (sum(attendances) OVER (PARTITION BY category_id) / sum(attendances) OVER ()) AS lift
FROM cells

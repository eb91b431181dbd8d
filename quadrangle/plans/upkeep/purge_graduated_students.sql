WITH purged AS (SELECT student_id, true AS goes FROM student WHERE year < 2025),
counted AS (
    SELECT 'student' AS table_name, count(*) AS rows_before, count(goes) AS deleted_rows, 0 AS anonymized_rows
    FROM student LEFT JOIN purged USING (student_id)
    UNION ALL
    SELECT 'registration', count(*), 0, count(goes) FROM registration LEFT JOIN purged USING (student_id)
    UNION ALL
    SELECT 'feedback', count(*), count(goes), 0 FROM feedback LEFT JOIN purged USING (student_id)
    UNION ALL
    SELECT 'survey_response', count(*), count(goes), 0 FROM survey_response LEFT JOIN purged USING (student_id)
    UNION ALL
    SELECT 'event_volunteer', count(*), count(goes), 0 FROM event_assignment LEFT JOIN purged USING (student_id)
    WHERE kind = 'volunteer'
)
SELECT *, rows_before - deleted_rows AS rows_after FROM counted

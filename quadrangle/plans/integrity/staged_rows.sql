-- Each different row of the thirteen tables as JSON, with its keys and its number of copies.
SELECT *, count(*) AS n_rows
FROM (
    SELECT 'event_category' AS table_name, to_json(t) AS doc, category_id AS row_id,
           NULL::BIGINT AS member_id, lower(rtrim(category_name, ' ')) AS unique_key
    FROM event_category t
    UNION ALL SELECT 'venue', to_json(t), venue_id, NULL, NULL FROM venue t
    UNION ALL SELECT 'equipment', to_json(t), equipment_id, NULL, NULL FROM equipment t
    UNION ALL SELECT 'organizer', to_json(t), organizer_id, NULL, NULL FROM organizer t
    UNION ALL SELECT 'coordinator', to_json(t), coordinator_id, NULL, NULL FROM coordinator t
    UNION ALL SELECT 'student', to_json(t), student_id, NULL, NULL FROM student t
    UNION ALL SELECT 'campus_event', to_json(t), event_id, NULL, NULL FROM campus_event t
    UNION ALL SELECT 'event_' || kind, to_json(t), event_id,
        CASE kind WHEN 'coordinator' THEN coordinator_id WHEN 'volunteer' THEN student_id ELSE equipment_id END,
        NULL FROM event_assignment t WHERE kind IN ('coordinator', 'volunteer', 'equipment')
    UNION ALL SELECT 'registration', to_json(t), registration_id, NULL, NULL FROM registration t
    UNION ALL SELECT 'feedback', to_json(t), feedback_id, NULL, event_id || '/' || student_id FROM feedback t
    UNION ALL SELECT 'survey_response', to_json(t), survey_id, NULL, NULL FROM survey_response t
)
GROUP BY ALL

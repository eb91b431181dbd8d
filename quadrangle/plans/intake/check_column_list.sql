SELECT line_id, cell_position, target_table, cell_name,
       CASE
           WHEN target_table || '.' || column_name IN ('registration.registration_id', 'feedback.feedback_id',
               'survey_response.survey_id', 'campus_event.event_id') THEN 'identity'
           WHEN target_table = 'campus_event' AND column_name IN ('duration_minutes', 'total_registrations')
               THEN 'computed'
           WHEN column_type IS NULL THEN 'unknown'
           ELSE 'repeated'
       END AS problem
FROM {{feed_cells}}
WHERE column_type IS NULL OR NOT is_first

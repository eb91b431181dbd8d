-- The columns that each target takes as cells, with their types.
SELECT * FROM (VALUES
    ('registration', 'external_name', 'text'),
    ('registration', 'external_email', 'text'),
    ('registration', 'registration_date', 'date'),
    ('registration', 'ticket_status', 'text'),
    ('registration', 'price', 'decimal'),
    ('feedback', 'rating', 'int'),
    ('feedback', 'comment', 'text'),
    ('survey_response', 'answers', 'text'),
    ('event_volunteer', 'hours_worked', 'decimal'),
    ('event_volunteer', 'role', 'text'),
    ('campus_event', 'title', 'text'),
    ('campus_event', 'description', 'text'),
    ('campus_event', 'scheduled_start', 'timestamp'),
    ('campus_event', 'scheduled_end', 'timestamp')
) cell_columns(target_table, column_name, column_type)

SELECT unnest([
    'event_category', 'venue', 'equipment', 'organizer', 'coordinator', 'student', 'campus_event',
    'event_coordinator', 'event_volunteer', 'event_equipment', 'registration', 'feedback', 'survey_response'
]) AS table_name

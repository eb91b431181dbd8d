-- What a full load stores of the next snapshot, whose rows stand in under the names of the staged tables.
WITH student AS (FROM next_student),
registration AS (FROM next_registration),
event_category AS (FROM next_record WHERE source_table = 'event_category'),
venue AS (FROM next_record WHERE source_table = 'venue'),
organizer AS (SELECT organizer_id, org_type, name FROM next_record WHERE source_table = 'organizer'),
campus_event AS (
    SELECT event_id, title, description, category_id, venue_id, organizer_id, scheduled_start, scheduled_end
    FROM next_record WHERE source_table = 'campus_event'
),
feedback AS (
    SELECT feedback_id, event_id, student_id, rating, comment FROM next_record WHERE source_table = 'feedback'
)
FROM {{loaded_rows}}

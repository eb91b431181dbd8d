-- Every value of the thirteen tables as JSON text, with its type, its column's bit and a number for its row.
WITH layouts AS (
    SELECT table_name, unnest(map_entries(types), recursive := true)
    FROM (VALUES
        ('event_category', MAP {'bigint': 'category_id', 'text': 'category_name'}),
        ('venue', MAP {'bigint': 'venue_id', 'text': 'name location', 'int': 'capacity'}),
        ('equipment', MAP {'bigint': 'equipment_id', 'text': 'name status', 'int': 'quantity'}),
        ('organizer', MAP {'bigint': 'organizer_id', 'text': 'org_type name'}),
        ('coordinator', MAP {'bigint': 'coordinator_id', 'text': 'name email department role_title phone'}),
        ('student', MAP {'bigint': 'student_id', 'text': 'name email major', 'int': 'year'}),
        ('campus_event', MAP {'bigint': 'event_id category_id venue_id organizer_id', 'text': 'title description',
                              'time': 'scheduled_start scheduled_end'}),
        ('event_coordinator', MAP {'bigint': 'event_id coordinator_id', 'text': 'role_description'}),
        ('event_volunteer', MAP {'bigint': 'event_id student_id', 'text': 'role', 'decimal(5,2)': 'hours_worked'}),
        ('event_equipment', MAP {'bigint': 'event_id equipment_id', 'int': 'quantity_assigned'}),
        ('registration', MAP {'bigint': 'registration_id event_id student_id', 'date': 'registration_date',
                              'text': 'external_name external_email ticket_status', 'decimal(10,2)': 'price'}),
        ('feedback', MAP {'bigint': 'feedback_id event_id student_id', 'text': 'comment', 'int': 'rating'}),
        ('survey_response', MAP {'bigint': 'survey_id event_id student_id', 'text': 'answers'})
    ) tables(table_name, types)
),
fields AS (
    SELECT *, 1 << (row_number() OVER (PARTITION BY table_name ORDER BY column_name) - 1) AS bit
    FROM (SELECT table_name, key AS type, unnest(string_split(value, ' ')) AS column_name FROM layouts)
),
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM (SELECT table_name, doc, unnest(range(n_rows)) FROM {{staged_rows}})
)
SELECT table_name, row_no, column_name, type, bit, nullif((doc -> column_name)::VARCHAR, 'null') AS value
FROM numbered JOIN fields USING (table_name)

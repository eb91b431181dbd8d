-- The rules on single columns, stated independently of the table specs that the jobs use.
SELECT * FROM (VALUES
    ('event_category',    'category_name',     true,  50,   NULL, NULL, NULL, NULL),
    ('venue',             'name',              true,  100,  NULL, NULL, NULL, NULL),
    ('venue',             'location',          true,  200,  NULL, NULL, NULL, NULL),
    ('venue',             'capacity',          true,  NULL, NULL, 1,    NULL, NULL),
    ('equipment',         'name',              true,  100,  NULL, NULL, NULL, NULL),
    ('equipment',         'quantity',          true,  NULL, NULL, 0,    NULL, NULL),
    ('equipment',         'status',            true,  NULL, 20,   NULL, NULL, NULL),
    ('organizer',         'org_type',          true,  NULL, 50,   NULL, NULL, NULL),
    ('organizer',         'name',              true,  100,  NULL, NULL, NULL, NULL),
    ('coordinator',       'name',              true,  100,  NULL, NULL, NULL, NULL),
    ('coordinator',       'email',             true,  NULL, 100,  NULL, NULL, NULL),
    ('coordinator',       'department',        false, 100,  NULL, NULL, NULL, NULL),
    ('coordinator',       'role_title',        false, 100,  NULL, NULL, NULL, NULL),
    ('coordinator',       'phone',             false, NULL, 20,   NULL, NULL, NULL),
    ('student',           'name',              true,  100,  NULL, NULL, NULL, NULL),
    ('student',           'email',             true,  NULL, 100,  NULL, NULL, NULL),
    ('student',           'major',             false, 100,  NULL, NULL, NULL, NULL),
    ('campus_event',      'title',             true,  200,  NULL, NULL, NULL, NULL),
    ('campus_event',      'category_id',       true,  NULL, NULL, NULL, NULL, 'event_category'),
    ('campus_event',      'venue_id',          true,  NULL, NULL, NULL, NULL, 'venue'),
    ('campus_event',      'organizer_id',      true,  NULL, NULL, NULL, NULL, 'organizer'),
    ('campus_event',      'scheduled_start',   true,  NULL, NULL, NULL, NULL, NULL),
    ('campus_event',      'scheduled_end',     true,  NULL, NULL, NULL, NULL, NULL),
    ('event_coordinator', 'event_id',          true,  NULL, NULL, NULL, NULL, 'campus_event'),
    ('event_coordinator', 'coordinator_id',    true,  NULL, NULL, NULL, NULL, 'coordinator'),
    ('event_coordinator', 'role_description',  false, 200,  NULL, NULL, NULL, NULL),
    ('event_volunteer',   'event_id',          true,  NULL, NULL, NULL, NULL, 'campus_event'),
    ('event_volunteer',   'student_id',        true,  NULL, NULL, NULL, NULL, 'student'),
    ('event_volunteer',   'role',              false, 100,  NULL, NULL, NULL, NULL),
    ('event_equipment',   'event_id',          true,  NULL, NULL, NULL, NULL, 'campus_event'),
    ('event_equipment',   'equipment_id',      true,  NULL, NULL, NULL, NULL, 'equipment'),
    ('event_equipment',   'quantity_assigned', true,  NULL, NULL, 1,    NULL, NULL),
    ('registration',      'event_id',          true,  NULL, NULL, NULL, NULL, 'campus_event'),
    ('registration',      'student_id',        false, NULL, NULL, NULL, NULL, 'student'),
    ('registration',      'external_name',     false, 100,  NULL, NULL, NULL, NULL),
    ('registration',      'external_email',    false, NULL, 100,  NULL, NULL, NULL),
    ('registration',      'registration_date', true,  NULL, NULL, NULL, NULL, NULL),
    ('registration',      'ticket_status',     true,  NULL, 20,   NULL, NULL, NULL),
    ('registration',      'price',             true,  NULL, NULL, 0,    NULL, NULL),
    ('feedback',          'event_id',          true,  NULL, NULL, NULL, NULL, 'campus_event'),
    ('feedback',          'student_id',        true,  NULL, NULL, NULL, NULL, 'student'),
    ('feedback',          'rating',            true,  NULL, NULL, 1,    5,    NULL),
    ('survey_response',   'event_id',          true,  NULL, NULL, NULL, NULL, 'campus_event'),
    ('survey_response',   'student_id',        true,  NULL, NULL, NULL, NULL, 'student'),
    ('survey_response',   'answers',           true,  NULL, NULL, NULL, NULL, NULL)
) rules(table_name, column_name, required, max_units, max_chars, low, high, parent)

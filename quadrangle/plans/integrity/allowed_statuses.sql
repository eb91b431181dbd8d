-- The values that the two status columns may hold, in lower case.
SELECT * FROM (VALUES
    ('status', ['available', 'in use']),
    ('ticket_status', ['pending', 'confirmed', 'cancelled', 'attended'])
) statuses(column_name, allowed)

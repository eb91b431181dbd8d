SELECT event_id, total_registrations FROM {{event_computed_columns}}

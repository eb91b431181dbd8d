SELECT event_id, scheduled_start, scheduled_end, duration_minutes FROM {{timed_events}}

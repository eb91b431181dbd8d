SELECT event_id, title, organizer_id, scheduled_start FROM campus_event ANTI JOIN registration USING (event_id)

SELECT event_id, scheduled_start, scheduled_end FROM campus_event WHERE scheduled_end <= scheduled_start

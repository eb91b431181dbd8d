SELECT * FROM campus_event

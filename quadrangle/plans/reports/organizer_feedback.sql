SELECT organizer_id, name AS organizer_name, event_id, title, feedback_id, rating, comment
FROM feedback JOIN campus_event USING (event_id) JOIN organizer USING (organizer_id)

SELECT registration_id, event_id, capacity,
       row_number() OVER (PARTITION BY event_id ORDER BY registration_date NULLS LAST, registration_id)
           - capacity AS waitlist_position
FROM {{classified_tickets}} JOIN campus_event USING (event_id) JOIN venue USING (venue_id)
WHERE is_active AND capacity > 0
QUALIFY waitlist_position > 0

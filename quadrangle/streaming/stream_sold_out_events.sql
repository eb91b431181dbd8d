SELECT event_id, capacity, count(*) OVER (PARTITION BY event_id) AS active_tickets,
       registration_date AS sold_out_date
FROM {{classified_tickets}} JOIN campus_event USING (event_id) JOIN venue USING (venue_id)
WHERE is_active AND registration_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY registration_date) = capacity

SELECT registration_id, event_id, price,
       first_value(registration_id) OVER (
           PARTITION BY event_id, coalesce(student_id::VARCHAR, address)
           ORDER BY registration_date NULLS LAST, registration_id
       ) AS original_registration_id
FROM {{classified_tickets}}
WHERE is_active AND event_id IS NOT NULL AND (student_id IS NOT NULL OR address IS NOT NULL)
QUALIFY registration_id <> original_registration_id

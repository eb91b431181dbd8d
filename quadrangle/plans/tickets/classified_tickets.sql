-- Each ticket with its status and its email address in the forms in which they are compared.
SELECT *, lower(rtrim(ticket_status, ' ')) AS status,
       status IN ('pending', 'confirmed', 'attended') AS is_active,
       status IN ('confirmed', 'attended') AS is_paid,
       if(external_email LIKE '%@%', lower(trim(external_email, ' ')), NULL) AS address
FROM registration

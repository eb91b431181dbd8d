-- A stored text keeps as many characters as fit its limit, those beyond U+FFFF taking two units.
SELECT * REPLACE (
    left(external_name, 100 - len(regexp_extract_all(external_name, '[\x{10000}-\x{10FFFF}]'))) AS external_name,
    left(external_email, 100) AS external_email,
    left(ticket_status, 20) AS ticket_status
)
FROM next_registration
WHERE registration_id IN (SELECT row_id FROM {{next_loaded_rows}} WHERE table_name = 'registration')

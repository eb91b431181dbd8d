SELECT * FROM {{event_ticket_totals}}

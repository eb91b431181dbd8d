SELECT *, rank() OVER (ORDER BY total_registrations DESC) AS popularity_rank FROM {{event_ticket_totals}}

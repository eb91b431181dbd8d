-- A recomputation over each snapshot.
SELECT later.*, earlier.total_registrations AS registrations_before, earlier.rate_rank AS rank_before
FROM (WITH loaded AS MATERIALIZED {{next_loaded_rows}} FROM {{loaded_event_totals}}) later
LEFT JOIN (WITH loaded AS MATERIALIZED {{loaded_rows}} FROM {{loaded_event_totals}}) earlier USING (event_id)

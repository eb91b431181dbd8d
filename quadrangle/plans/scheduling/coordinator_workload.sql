SELECT coordinator_id, date_trunc('month', scheduled_start)::DATE AS month_start, count(*) AS n_events,
       sum(duration_minutes)::BIGINT AS scheduled_minutes, sum(total_registrations)::BIGINT AS tickets
FROM (SELECT DISTINCT event_id, coordinator_id FROM event_assignment WHERE kind = 'coordinator')
JOIN {{event_computed_columns}} USING (event_id)
SEMI JOIN coordinator USING (coordinator_id)
WHERE scheduled_end > scheduled_start
GROUP BY ALL

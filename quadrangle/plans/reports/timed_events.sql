SELECT *, date_diff('minute', date_trunc('minute', scheduled_start), date_trunc('minute', scheduled_end))::INT
          AS duration_minutes
FROM campus_event

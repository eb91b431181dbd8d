SELECT event_id, count(*) AS tickets FROM registration WHERE event_id IS NOT NULL GROUP BY ALL

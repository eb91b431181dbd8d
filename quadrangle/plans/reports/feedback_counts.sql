SELECT event_id, count(*)::INT AS feedbacks FROM feedback WHERE event_id IS NOT NULL GROUP BY ALL

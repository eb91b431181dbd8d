SELECT target_table, date_trunc('hour', submitted_at) AS hour_start, count(*) AS n_lines,
       count(*) FILTER (received_at > submitted_at + INTERVAL 1 HOUR) AS late_lines,
       max(received_at) AS last_received_at
FROM {{feed_lines}}
WHERE submitted_at IS NOT NULL
GROUP BY ALL

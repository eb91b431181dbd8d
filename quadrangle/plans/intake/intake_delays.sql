SELECT target_table,
       date_diff('minute', date_trunc('minute', submitted_at), date_trunc('minute', received_at))::INT
           AS delay_minutes,
       count(*) AS n_lines
FROM {{feed_lines}}
GROUP BY ALL

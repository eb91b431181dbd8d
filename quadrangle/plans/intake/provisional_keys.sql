SELECT batch_id, line_id,
       (SELECT coalesce(max(registration_id), 0) FROM registration)
           + row_number() OVER (ORDER BY batch_id, line_id) AS registration_id
FROM {{feed_lines}}
WHERE target_table = 'registration'

WITH lines AS (
    SELECT target_table, batch_id, fault,
           count(*) FILTER (fault IS NULL) OVER (PARTITION BY target_table, batch_id) AS good
    FROM {{judged_lines}}
)
SELECT target_table, fault, sum(n)::BIGINT AS faulty_lines, count(*) AS batches,
       sum(good)::BIGINT AS good_lines_held_up
FROM (SELECT *, count(*) AS n FROM lines WHERE fault IS NOT NULL GROUP BY ALL)
GROUP BY ALL

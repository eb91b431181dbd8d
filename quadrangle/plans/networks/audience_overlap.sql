WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS size
    FROM (SELECT DISTINCT event_id, student_id FROM registration)
    WHERE event_id IS NOT NULL AND student_id IS NOT NULL
),
pairs AS (
    SELECT a.event_id, b.event_id AS other_event_id, count(*) AS shared_students,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM members a JOIN members b ON a.student_id = b.student_id AND a.event_id <> b.event_id
    GROUP BY a.event_id, b.event_id, a.size, b.size
)
SELECT event_id,
       row_number() OVER (
           PARTITION BY event_id ORDER BY jaccard DESC, shared_students DESC, other_event_id
       )::INT AS place,
       other_event_id, shared_students, jaccard
FROM pairs
WHERE shared_students >= 2
QUALIFY place <= 5

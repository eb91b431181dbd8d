-- Each judged line with the outcome of its batch and its new id. Batches that share a pair with
-- another are walked one by one, carrying the list of pairs taken so far.
WITH RECURSIVE judged AS MATERIALIZED (
    SELECT *, if(target_table IN ('feedback', 'event_volunteer'), event_id || '/' || student_id, NULL) AS pair
    FROM {{judged_lines}}
),
stored_pairs AS (
    SELECT 'feedback' AS target_table, event_id || '/' || student_id AS pair, true AS is_stored FROM feedback
    UNION
    SELECT 'event_volunteer', event_id || '/' || student_id, true FROM event_assignment WHERE kind = 'volunteer'
),
batches AS MATERIALIZED (
    SELECT target_table, batch_id, list(pair) FILTER (claims > 1) AS shared_pairs,
           CASE
               WHEN count(fault) > 0 THEN 'faulty'
               WHEN bool_or(is_stored) OR count(pair) > count(DISTINCT pair) THEN 'duplicate'
           END AS rejection
    FROM (SELECT *, count(pair) OVER (PARTITION BY target_table, pair) AS claims FROM judged)
    LEFT JOIN stored_pairs USING (target_table, pair)
    GROUP BY ALL
),
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY target_table ORDER BY batch_id) AS turn
    FROM batches
    WHERE rejection IS NULL AND len(shared_pairs) > 0
),
walk AS (
    SELECT target_table, batch_id, turn, false AS clashes, shared_pairs AS taken FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.target_table, q.batch_id, q.turn, list_has_any(taken, shared_pairs),
           CASE WHEN list_has_any(taken, shared_pairs) THEN taken ELSE taken || shared_pairs END
    FROM walk w JOIN queue q ON q.target_table = w.target_table AND q.turn = w.turn + 1
),
outcomes AS (
    SELECT target_table, batch_id, coalesce(rejection, if(clashes, 'duplicate', 'accepted')) AS outcome
    FROM batches LEFT JOIN walk USING (target_table, batch_id)
),
last_ids AS (
    SELECT 'registration' AS target_table, coalesce(max(registration_id), 0) AS last_id FROM registration
    UNION ALL SELECT 'feedback', coalesce(max(feedback_id), 0) FROM feedback
    UNION ALL SELECT 'survey_response', coalesce(max(survey_id), 0) FROM survey_response
    UNION ALL SELECT 'campus_event', coalesce(max(event_id), 0) FROM campus_event
)
SELECT judged.*, outcome,
       if(outcome = 'accepted', last_id, NULL)
           + row_number() OVER (PARTITION BY target_table, outcome ORDER BY batch_id, line_id) AS new_id
FROM judged JOIN outcomes USING (target_table, batch_id) LEFT JOIN last_ids USING (target_table)

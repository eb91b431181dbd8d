SELECT answer AS verdict, rating, count(*) AS n_pairs
FROM (SELECT event_id, student_id, max(survey_id) AS survey_id FROM survey_response GROUP BY ALL)
LEFT JOIN (SELECT survey_id, answer FROM {{given_answers}} WHERE question = 'q1') USING (survey_id)
LEFT JOIN {{first_ratings}} USING (event_id, student_id)
WHERE event_id IS NOT NULL AND student_id IS NOT NULL
GROUP BY ALL

SELECT event_id, question, answer, count(*) AS responses,
       count(*) / sum(count(*)) OVER (PARTITION BY event_id, question) AS share
FROM {{given_answers}}
WHERE event_id IS NOT NULL
GROUP BY event_id, question, answer

SELECT new_id AS survey_id, line_id, event_id, student_id, stored['answers'] AS answers
FROM {{decided_lines}}
WHERE target_table = 'survey_response' AND outcome = 'accepted'

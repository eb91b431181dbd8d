-- The non-blank string answers of each response that is a JSON object. DuckDB also accepts
-- trailing commas, NaN and Infinity, so the text outside strings is checked for those.
WITH objects AS MATERIALIZED (
    SELECT DISTINCT survey_id, event_id, answers
    FROM survey_response
    WHERE json_valid(answers) AND regexp_matches(answers, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(answers, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
),
members AS (
    SELECT survey_id, event_id, member.key AS question, member.type AS json_kind, member.value AS json_value
    FROM objects, json_each(answers) member
    WHERE member.key IN ('q1', 'q2', 'q3', 'q4')
    QUALIFY member.id = max(member.id) OVER (PARTITION BY survey_id, member.key)
)
SELECT survey_id, event_id, question, lower(trim(json_value ->> '$', ' ')) AS answer
FROM members
WHERE json_kind = 'VARCHAR' AND answer <> ''

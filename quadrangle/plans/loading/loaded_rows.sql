-- The organizers, students, events, tickets and feedback that a full load stores, as JSON. Ids may be null or
-- repeated here: of the loadable rows that share one the least is kept, and only then do unique keys apply.
WITH valid AS MATERIALIZED (
    SELECT table_name, row_id, unique_key, doc, doc ->> 'title' AS title, doc ->> 'name' AS name,
           (doc ->> 'category_id')::BIGINT AS category_id, (doc ->> 'venue_id')::BIGINT AS venue_id,
           (doc ->> 'organizer_id')::BIGINT AS organizer_id, (doc ->> 'event_id')::BIGINT AS event_id,
           (doc ->> 'student_id')::BIGINT AS student_id, (doc ->> 'rating')::INT AS rating,
           left(title, 200 - len(regexp_extract_all(title, '[\x{10000}-\x{10FFFF}]'))) AS stored_title,
           left(name, 100 - len(regexp_extract_all(name, '[\x{10000}-\x{10FFFF}]'))) AS stored_name
    FROM {{staged_rows}} s
    ANTI JOIN (FROM {{rule_breaches}} WHERE rule_family <> 'reference') b USING (table_name, doc)
    WHERE row_id IS NOT NULL
),
categories AS (
    SELECT min(row_id)
    FROM (
        FROM valid WHERE table_name = 'event_category'
        QUALIFY 1 = row_number() OVER (PARTITION BY row_id ORDER BY doc ->> 'category_name')
    )
    GROUP BY unique_key
),
students AS (FROM valid WHERE table_name = 'student'),
hosts AS (
    FROM valid WHERE table_name = 'organizer'
    QUALIFY 1 = row_number() OVER (PARTITION BY row_id ORDER BY doc ->> 'org_type', name)
),
events AS MATERIALIZED (
    FROM valid SEMI JOIN hosts USING (organizer_id)
    WHERE table_name = 'campus_event' AND category_id IN (FROM categories)
      AND venue_id IN (SELECT row_id FROM valid WHERE table_name = 'venue')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY row_id
        ORDER BY stored_title, doc ->> 'description' NULLS FIRST, category_id, venue_id, organizer_id,
                 (doc ->> 'scheduled_start')::TIMESTAMP, (doc ->> 'scheduled_end')::TIMESTAMP
    )
),
children AS (
    FROM valid SEMI JOIN events USING (event_id)
    WHERE student_id IS NULL OR student_id IN (SELECT row_id FROM students)
),
ratings AS (
    FROM (
        FROM children WHERE table_name = 'feedback'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY row_id ORDER BY event_id, student_id, rating, doc ->> 'comment' NULLS FIRST
        )
    )
    QUALIFY 1 = row_number() OVER (PARTITION BY event_id, student_id ORDER BY row_id)
)
FROM hosts
UNION ALL FROM students
UNION ALL FROM events
UNION ALL FROM children WHERE table_name = 'registration'
UNION ALL FROM ratings

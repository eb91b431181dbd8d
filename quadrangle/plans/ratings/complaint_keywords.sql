WITH used AS (
    SELECT DISTINCT feedback_id, category_id, rating, unnest(regexp_extract_all(lower(comment), '\pL+')) AS word
    FROM feedback JOIN campus_event USING (event_id)
    WHERE rating BETWEEN 1 AND 5 AND category_id IS NOT NULL
),
counted AS (
    SELECT category_id, word, count(*) AS n_comments, count(*) FILTER (rating <= 2) AS low_comments
    FROM used
    GROUP BY ALL
)
SELECT category_id,
       row_number() OVER (
           PARTITION BY category_id ORDER BY low_comments / n_comments DESC, n_comments DESC, word
       )::INT AS place,
       word, n_comments, low_comments
FROM counted
WHERE n_comments >= 5 AND low_comments >= 1
QUALIFY place <= 10

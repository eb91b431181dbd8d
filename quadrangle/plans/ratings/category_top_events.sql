SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY mean_rating DESC, ratings DESC, event_id)::INT AS place,
       event_id, title, ratings, mean_rating
FROM {{event_ratings}} SEMI JOIN event_category USING (category_id)
WHERE ratings >= 5
QUALIFY place <= 10

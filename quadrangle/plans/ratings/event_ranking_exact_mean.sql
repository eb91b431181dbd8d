SELECT event_id, ratings, mean_rating,
       rank() OVER (ORDER BY (stars << 80) // ratings DESC) AS exact_rank,
       rank() OVER (ORDER BY stars // ratings DESC) AS whole_rank
FROM {{event_ratings}}

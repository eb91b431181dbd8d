SELECT lower(rtrim(category_name, ' ')) AS name_key, count(*) AS n_rows, min(category_id) AS first_category_id
FROM event_category
WHERE category_name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

SELECT ['category_month', 'category', 'month', 'total'][1 + grouping(category_id, month_start)] AS grain,
       category_id, month_start, count(*) AS tickets,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(price) FILTER (student_id IS NULL), 0)::DECIMAL(20, 2) AS guest_revenue
FROM (SELECT *, date_trunc('month', registration_date)::DATE AS month_start FROM {{classified_tickets}})
JOIN campus_event USING (event_id)
WHERE is_paid AND price >= 0
GROUP BY CUBE (category_id, month_start)

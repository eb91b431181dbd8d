WITH people AS (
    SELECT event_id,
           list_sort(list_distinct(list(coordinator_id) FILTER (kind = 'coordinator'))) AS staff,
           count(DISTINCT student_id) FILTER (kind = 'volunteer') AS helpers
    FROM event_assignment
    GROUP BY ALL
),
items AS (
    SELECT event_id, list({equipment_id: equipment_id, quantity: quantity} ORDER BY equipment_id) AS kit
    FROM (
        SELECT event_id, equipment_id, max(quantity_assigned) AS quantity
        FROM event_assignment
        WHERE kind = 'equipment' AND equipment_id IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT event_id, title, category_name, venue.name AS venue_name, organizer.name AS organizer_name,
       coalesce(staff, []) AS coordinator_ids, coalesce(kit, []) AS equipment_list,
       coalesce(helpers, 0) AS volunteers
FROM campus_event
LEFT JOIN event_category USING (category_id)
LEFT JOIN venue USING (venue_id)
LEFT JOIN organizer USING (organizer_id)
LEFT JOIN people USING (event_id)
LEFT JOIN items USING (event_id)

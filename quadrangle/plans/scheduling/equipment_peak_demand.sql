WITH allocations AS (
    SELECT equipment_id, event_id, scheduled_start, scheduled_end, max(quantity_assigned) AS held
    FROM event_assignment JOIN campus_event USING (event_id)
    WHERE kind = 'equipment' AND quantity_assigned > 0 AND scheduled_end > scheduled_start
    GROUP BY ALL
),
peaks AS (
    SELECT equipment_id, peak_at, sum(held)::BIGINT AS demand
    FROM (SELECT DISTINCT equipment_id, scheduled_start AS peak_at FROM allocations)
    JOIN allocations USING (equipment_id)
    WHERE peak_at >= scheduled_start AND peak_at < scheduled_end
    GROUP BY equipment_id, peak_at
    QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY sum(held) DESC, peak_at) = 1
)
SELECT equipment_id, quantity AS stock, coalesce(demand, 0) AS peak_demand, peak_at,
       if(quantity IS NULL, NULL, greatest(peak_demand - quantity, 0)) AS shortfall
FROM equipment LEFT JOIN peaks USING (equipment_id)

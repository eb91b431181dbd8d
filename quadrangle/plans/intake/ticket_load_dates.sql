SELECT received_at::DATE AS load_date, count(*) AS n_lines,
       count(*) FILTER (NOT map_contains(sent, 'registration_date')) AS dated_on_load
FROM {{ticket_cells}}
GROUP BY ALL

-- Each line for the five targets with its stored values as text, and its fault if it has one.
WITH lines AS MATERIALIZED {{feed_lines}},
line_values AS (
    SELECT line_id, target_table AS table_name, column_name, failed,
           CASE
               WHEN c.is_first AND k.column_type = 'text' THEN c.raw_value
               WHEN c.is_first THEN nullif(concat(int_value, decimal_value, date_value, timestamp_value), '')
               WHEN column_name = 'registration_date' THEN received_at::DATE::VARCHAR
               WHEN column_name = 'ticket_status' THEN 'Pending'
               WHEN column_name = 'price' THEN '0.00'
           END AS value
    FROM lines
    JOIN {{cell_columns}} k USING (target_table)
    LEFT JOIN (FROM {{feed_cells}} WHERE is_first) c USING (line_id, target_table, column_name)
    LEFT JOIN {{coerce_types}} USING (line_id, column_name)
),
ruled AS (
    SELECT *, coalesce(max_chars, max_units - len(regexp_extract_all(value, '[\x{10000}-\x{10FFFF}]'))) AS room
    FROM line_values
    LEFT JOIN {{column_rules}} USING (table_name, column_name)
    LEFT JOIN {{allowed_statuses}} USING (column_name)
),
per_line AS (
    SELECT line_id,
           map_from_entries(list((column_name, coalesce(left(value, room), value)))) AS stored,
           bool_or(failed) AS bad_conversion,
           bool_or(
               (required AND value IS NULL) OR length(rtrim(value, ' ')) > room
               OR try_cast(value AS DOUBLE) < low OR try_cast(value AS DOUBLE) > high
               OR NOT list_contains(allowed, lower(rtrim(value, ' ')))
           ) AS bad_value
    FROM ruled
    GROUP BY line_id
),
parented AS (
    SELECT *, CASE
        WHEN target_table = 'campus_event' THEN category_id IN (SELECT category_id FROM event_category)
            AND venue_id IN (SELECT venue_id FROM venue) AND organizer_id IN (SELECT organizer_id FROM organizer)
        ELSE event_id IN (SELECT event_id FROM campus_event) AND (student_id IN (SELECT student_id FROM student)
            OR (student_id IS NULL AND target_table = 'registration'))
    END AS has_parents,
    CASE
        WHEN target_table = 'campus_event' THEN category_id IS NULL OR venue_id IS NULL OR organizer_id IS NULL
        ELSE event_id IS NULL OR (student_id IS NULL AND target_table <> 'registration')
    END AS lacks_key
    FROM lines
)
SELECT parented.*, stored,
       CASE
           WHEN line_id IN (SELECT line_id FROM {{check_column_list}}) THEN 'bad_column'
           WHEN bad_conversion THEN 'bad_conversion'
           WHEN bad_value OR lacks_key
               OR stored['scheduled_end']::TIMESTAMP <= stored['scheduled_start']::TIMESTAMP THEN 'bad_value'
           WHEN NOT has_parents THEN 'bad_reference'
       END AS fault
FROM parented JOIN per_line USING (line_id)

-- Each staged row once for every column and rule family in which it offends.
WITH staged AS MATERIALIZED {{staged_rows}},
cells AS (
    SELECT *, doc ->> column_name AS value
    FROM staged JOIN {{column_rules}} USING (table_name) LEFT JOIN {{allowed_statuses}} USING (column_name)
),
judged AS (
    SELECT c.*, unnest([
        if(required AND value IS NULL, 'required', NULL),
        if(length(rtrim(value, ' ')) > max_chars
           OR length(regexp_replace(rtrim(value, ' '), '[\x{10000}-\x{10FFFF}]', '..', 'g')) > max_units,
           'length', NULL),
        if(try_cast(value AS DOUBLE) < low OR try_cast(value AS DOUBLE) > high, 'range', NULL),
        if(NOT list_contains(allowed, lower(rtrim(value, ' '))), 'status', NULL),
        if(column_name = 'scheduled_end'
           AND (doc ->> 'scheduled_end')::TIMESTAMP <= (doc ->> 'scheduled_start')::TIMESTAMP, 'time', NULL),
        if(parent IS NOT NULL AND value IS NOT NULL AND p.row_id IS NULL, 'reference', NULL)
    ]) AS rule_family
    FROM cells c
    LEFT JOIN (SELECT DISTINCT table_name, row_id FROM staged) p
        ON p.table_name = c.parent AND p.row_id = try_cast(c.value AS BIGINT)
)
SELECT * FROM judged WHERE rule_family IS NOT NULL

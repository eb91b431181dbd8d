WITH trimmed AS (
    SELECT *, trim(raw_value, ' ') AS t FROM {{feed_cells}} WHERE is_first AND column_type <> 'text'
),
converted AS (
    SELECT line_id, column_name, raw_value,
           CASE WHEN column_type = 'int' AND regexp_full_match(t, '[+-]?\d+') THEN try_cast(t AS INT)
           END AS int_value,
           CASE WHEN column_type = 'decimal' AND regexp_full_match(t, '[+-]?\d*\.?\d*') AND regexp_matches(t, '\d')
               THEN if(column_name = 'price', try_cast(t AS DECIMAL(10, 2)), try_cast(t AS DECIMAL(5, 2)))
           END AS decimal_value,
           CASE WHEN column_type = 'date' AND regexp_full_match(t, '\d{4}-\d\d-\d\d') AND t >= '0001'
               THEN try_cast(t AS DATE)
           END AS date_value,
           CASE WHEN column_type = 'timestamp' AND t >= '0001' AND t[12:13] < '24' AND t[18:19] < '60'
                AND regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?')
               THEN try_cast(t AS TIMESTAMP)
           END AS timestamp_value
    FROM trimmed
)
SELECT *, raw_value IS NOT NULL AND concat(int_value, decimal_value, date_value, timestamp_value) = '' AS failed
FROM converted

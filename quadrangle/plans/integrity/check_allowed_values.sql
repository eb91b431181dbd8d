SELECT table_name, row_id, value AS bad_value FROM {{rule_breaches}} WHERE rule_family = 'status'

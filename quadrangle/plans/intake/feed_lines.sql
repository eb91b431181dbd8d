SELECT DISTINCT ON (line_id) * FROM intake_line

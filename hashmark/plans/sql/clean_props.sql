SELECT * REPLACE (@present(line_value) AS line_value) FROM stored_props

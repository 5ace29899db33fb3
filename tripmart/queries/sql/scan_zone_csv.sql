SELECT * EXCLUDE (field_count) FROM zone_lines WHERE field_count = 4

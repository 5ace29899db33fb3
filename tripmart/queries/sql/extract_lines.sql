SELECT line.*, header.fields AS names, CASE
    WHEN header.fields IS NULL THEN 'no_header'
    WHEN line.line_text = '' THEN 'blank'
    WHEN line.fields IS NULL THEN 'unclosed_quote'
    WHEN len(line.fields) <> len(header.fields) THEN 'field_count'
END AS reason
FROM extract_fields AS line
LEFT JOIN (SELECT * FROM extract_fields WHERE line_no = 1 AND line_text <> '') AS header USING (file_name)
WHERE line.line_no > 1

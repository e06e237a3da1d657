WITH ${export_records}
SELECT file_name, line_text FROM kinds WHERE kind = 'malformed'

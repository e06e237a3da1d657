WITH ${export_records}
SELECT * EXCLUDE (file_name) FROM export_records

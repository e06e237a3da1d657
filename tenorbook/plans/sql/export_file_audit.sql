WITH ${export_records}
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'malformed') AS malformed_lines,
       count(*) FILTER (kind = 'record') AS records,
       count(*) FILTER (len(fields) < 8) AS short_records,
       count(*) FILTER (fields[6] IS NOT NULL AND amount IS NULL) AS bad_amount_records,
       min(line_no) FILTER (kind = 'malformed') AS first_malformed_line
FROM lines GROUP BY 1

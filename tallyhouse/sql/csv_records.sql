-- The record lines of readable raw files, with their header's names.
-- uses: csv_lines, csv_headers
SELECT file_id, line_no, line, fields, names
FROM csv_lines JOIN csv_headers USING (file_id)
WHERE NOT is_header
  AND list_bool_and([len(list_filter(names, lambda name: name = lower(wanted))) = 1 FOR wanted IN expected])

-- uses: csv_records
SELECT file_id, line_no, CAST(len(names) AS INT) AS expected_fields, CAST(len(fields) AS INT) AS found_fields,
       line AS raw_line
FROM csv_records
WHERE len(fields) <> len(names)

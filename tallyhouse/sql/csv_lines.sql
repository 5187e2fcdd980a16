-- The lines of the raw files that are not blank, split into unquoted fields.
SELECT file_id, line_no, line, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       [CASE WHEN regexp_full_match(field, '"([^"\\]|\\.)*"') THEN replace(field[2:-2], '\"', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS fields
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines FROM csv_files)
)
WHERE NOT regexp_full_match(line, ' *')

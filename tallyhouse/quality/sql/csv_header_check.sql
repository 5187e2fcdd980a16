-- uses: csv_lines, csv_headers
WITH checked AS (
    SELECT file_id, names, [lower(name) FOR name IN expected] AS lowered,
           coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(names, lower(name))], ','), '')
               AS missing_columns,
           (SELECT count(*) FROM csv_lines l WHERE l.file_id = h.file_id AND NOT is_header) AS record_count
    FROM csv_headers h
),
counted AS (
    SELECT *, CAST(len([name FOR name IN names IF NOT list_contains(lowered, name)]) AS INT) AS extra_columns
    FROM checked
)
SELECT file_id,
       CASE WHEN len(names) = 0 THEN 'empty'
            WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN len(names) - extra_columns > 14 THEN 'repeated_columns'
            WHEN record_count = 0 THEN 'no_records'
            ELSE 'ok' END AS status,
       missing_columns, extra_columns, record_count, names = lowered AS standard_layout
FROM counted

WITH contents AS (
    SELECT upload_id, count(*) AS row_count,
           list_sort(list([coalesce(field, '') FOR field IN [*COLUMNS(* EXCLUDE (upload_id, line_no))]])) AS content
    FROM landing_rows
    GROUP BY upload_id
)
SELECT upload_id, first(upload_id) OVER alike AS first_upload_id, row_count,
       object_key = first(object_key) OVER alike AS same_key
FROM contents JOIN uploads USING (upload_id)
WINDOW alike AS (PARTITION BY content ORDER BY uploaded_at, upload_id)
QUALIFY upload_id <> first_upload_id

-- uses: typed_landing
WITH writes AS (
    SELECT *, row_number() OVER (ORDER BY uploaded_at, upload_id) AS turn FROM uploads
),
folder_at_run AS (
    SELECT runs.turn AS run, files.upload_id
    FROM writes runs JOIN writes files ON files.turn <= runs.turn
    WHERE ends_with(runs.object_key, '.csv')
    QUALIFY files.turn = max(files.turn) OVER (PARTITION BY runs.turn, files.object_key)
),
readings AS (
    SELECT upload_id, count(*) AS runs, max(run) AS last_run FROM folder_at_run GROUP BY upload_id
)
SELECT upload_id, line_no, uuid, total_revenue, CASE WHEN uuid IS NULL THEN runs ELSE 1 END AS copies
FROM typed_landing JOIN readings USING (upload_id)
WHERE NOT over_wide
QUALIFY uuid IS NULL OR last_run = max(last_run) OVER (PARTITION BY uuid)

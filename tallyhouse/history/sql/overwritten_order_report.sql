-- uses: typed_landing
WITH files AS (
    SELECT *, lead(upload_id) OVER later AS replaced_by_upload_id, lead(uploaded_at) OVER later AS replaced_at
    FROM uploads
    WINDOW later AS (PARTITION BY object_key ORDER BY uploaded_at, upload_id)
)
SELECT uuid, upload_id AS last_upload_id, object_key, count(*) AS row_count,
       CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue, replaced_by_upload_id, replaced_at
FROM typed_landing JOIN files USING (upload_id)
WHERE uuid IS NOT NULL
GROUP BY uuid, upload_id, uploaded_at, object_key, replaced_by_upload_id, replaced_at
QUALIFY bool_and(replaced_by_upload_id IS NOT NULL) OVER (PARTITION BY uuid)
    AND row_number() OVER (PARTITION BY uuid ORDER BY uploaded_at DESC, upload_id DESC) = 1

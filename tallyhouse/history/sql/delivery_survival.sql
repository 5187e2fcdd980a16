-- uses: ever_held
SELECT upload_id, object_key,
       count(line_no) AS rows_loaded,
       count(line_no) - count(replaced_at) AS rows_current,
       CASE WHEN rows_current = 0 THEN coalesce(max(replaced_at), uploaded_at) END AS obsolete_since
FROM uploads
LEFT JOIN (
    SELECT upload_id, line_no,
           min(uploaded_at) FILTER (uuid IS NOT NULL)
               OVER (PARTITION BY uuid ORDER BY turn RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS replaced_at
    FROM ever_held
) USING (upload_id)
WHERE ends_with(object_key, '.csv')
GROUP BY upload_id, object_key, uploaded_at

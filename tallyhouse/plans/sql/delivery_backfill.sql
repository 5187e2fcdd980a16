-- uses: caught_up
SELECT * EXCLUDE (upload_id, line_no, uploaded_at, upload_day, turn),
       upload_id AS source_upload_id, line_no AS source_line_no
FROM caught_up

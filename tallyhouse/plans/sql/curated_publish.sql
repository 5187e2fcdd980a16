-- uses: typed_landing
SELECT * EXCLUDE (upload_id, line_no, over_wide) FROM typed_landing

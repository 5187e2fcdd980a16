-- The whole landing as one batch of order rows, without the over-wide ones.
-- uses: typed_landing
SELECT * EXCLUDE (upload_id, line_no, over_wide) FROM typed_landing WHERE NOT over_wide

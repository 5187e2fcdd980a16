-- uses: landed_values
SELECT column_name, count(upload_id) AS row_count, count(upload_id) - count(raw_value) AS missing_count,
       count(DISTINCT raw_value) AS distinct_count, CAST(max(length(raw_value)) AS INT) AS max_length,
       count(*) FILTER (bad_number OR too_wide) AS unusable_count
FROM (SELECT column_name FROM (DESCRIBE warehouse_orders))
LEFT JOIN landed_values USING (column_name)
GROUP BY column_name

-- One row per landed record, field and fault.
-- uses: landed_values, known_dates
SELECT upload_id, line_no, column_name, reason, raw_value
FROM (
    SELECT *, 'missing_key' AS reason FROM landed_values WHERE column_name = 'uuid' AND raw_value IS NULL
    UNION ALL SELECT *, 'bad_number' FROM landed_values WHERE bad_number
    UNION ALL SELECT *, 'too_wide' FROM landed_values WHERE too_wide
    UNION ALL
    SELECT *, 'bad_date' FROM landed_values ANTI JOIN known_dates ON text = raw_value
    WHERE column_name IN ('order_date', 'ship_date') AND raw_value IS NOT NULL
)

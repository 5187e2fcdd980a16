-- One row per landed record and field: the text as landed, and whether typing or its width loses it.
-- uses: typed_landing
SELECT upload_id, line_no, column_name, nullif(landed.text, '') AS raw_value,
       raw_value IS NOT NULL AND typed.text IS NULL AS bad_number,
       coalesce(length(raw_value) > width, false) AS too_wide
FROM (FROM landing_rows
      UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (upload_id, line_no))))) landed
JOIN (
    FROM (SELECT upload_id, line_no, CAST(COLUMNS(* EXCLUDE (upload_id, line_no)) AS VARCHAR) FROM typed_landing)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (upload_id, line_no))))
) typed USING (upload_id, line_no, column_name)
LEFT JOIN (
    VALUES ('country', 100), ('item_type', 50), ('sales_channel', 20), ('order_priority', 5),
           ('order_date', 20), ('region', 100), ('ship_date', 20)
) widths(column_name, width) USING (column_name)

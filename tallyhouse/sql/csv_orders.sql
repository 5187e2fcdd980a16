-- The typed records of all readable raw files that fit the warehouse, with their file and line.
-- uses: csv_fields
SELECT * REPLACE (try_cast(units_sold AS INT) AS units_sold, try_cast(unit_price AS DECIMAL(10, 2)) AS unit_price,
                  try_cast(unit_cost AS DECIMAL(10, 2)) AS unit_cost)
FROM (
    SELECT CASE WHEN regexp_full_match(COLUMNS('^(uuid|units_sold)$'),
                                       '[\s\v]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\s\v]*')
                THEN try_cast(regexp_replace(COLUMNS('^(uuid|units_sold)$'),
                                             '(?s)^[\s\v]*([+-]?)([0-9]*).*', '\10\2') AS BIGINT) END,
           try_cast(regexp_extract(COLUMNS('^(unit|total)_'),
                                   '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1)
                    AS DECIMAL(15, 2)),
           country, item_type, sales_channel, order_priority, order_date, region, ship_date,
           file_id AS source_file_id, line_no AS source_line_no
    FROM csv_fields
    WHERE NOT coalesce(length(country) > 100 OR length(item_type) > 50 OR length(sales_channel) > 20
                       OR length(order_priority) > 5 OR length(order_date) > 20 OR length(region) > 100
                       OR length(ship_date) > 20, false)
)

-- The landed rows in their warehouse types, with a flag for text that exceeds its width.
SELECT upload_id, line_no, uuid, country, item_type, sales_channel, order_priority, order_date, region,
       ship_date, units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit,
       coalesce(length(country) > 100 OR length(item_type) > 50 OR length(sales_channel) > 20
                OR length(order_priority) > 5 OR length(order_date) > 20 OR length(region) > 100
                OR length(ship_date) > 20, false) AS over_wide
FROM (
    SELECT upload_id, line_no,
           nullif(COLUMNS('^(country|item_type|sales_channel|order_priority|region|.*_date)$'), ''),
           try_cast(uuid AS BIGINT) AS uuid,
           try_cast(units_sold AS INT) AS units_sold,
           try_cast(COLUMNS('^unit_') AS DECIMAL(10, 2)),
           try_cast(COLUMNS('^total_') AS DECIMAL(15, 2))
    FROM (
        SELECT upload_id, line_no, country, item_type, sales_channel, order_priority, order_date, region, ship_date,
               CASE WHEN regexp_full_match(COLUMNS('^(uuid|units_sold)$'),
                                           '[\s\v]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\s\v]*')
                    THEN regexp_replace(COLUMNS('^(uuid|units_sold)$'), '(?s)^[\s\v]*([+-]?)([0-9]*).*', '\10\2') END,
               nullif(regexp_extract(COLUMNS('^(unit|total)_'),
                                     '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1), '')
        FROM landing_rows
    )
)

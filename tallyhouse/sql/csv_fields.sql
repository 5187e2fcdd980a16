-- The order fields of every record of the readable raw files, as text.
-- uses: csv_records
SELECT file_id, line_no,
       nullif(fields[list_position(names, 'uuid')], '') AS uuid,
       nullif(fields[list_position(names, 'country')], '') AS country,
       nullif(fields[list_position(names, 'itemtype')], '') AS item_type,
       nullif(fields[list_position(names, 'saleschannel')], '') AS sales_channel,
       nullif(fields[list_position(names, 'orderpriority')], '') AS order_priority,
       nullif(fields[list_position(names, 'orderdate')], '') AS order_date,
       nullif(fields[list_position(names, 'region')], '') AS region,
       nullif(fields[list_position(names, 'shipdate')], '') AS ship_date,
       nullif(fields[list_position(names, 'unitssold')], '') AS units_sold,
       nullif(fields[list_position(names, 'unitprice')], '') AS unit_price,
       nullif(fields[list_position(names, 'unitcost')], '') AS unit_cost,
       nullif(fields[list_position(names, 'totalrevenue')], '') AS total_revenue,
       nullif(fields[list_position(names, 'totalcost')], '') AS total_cost,
       nullif(fields[list_position(names, 'totalprofit')], '') AS total_profit
FROM csv_records

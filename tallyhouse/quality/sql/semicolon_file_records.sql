-- uses: csv_lines, csv_headers
WITH split_at_semicolons AS (
    SELECT file_id, line_no, line, is_header,
           [CASE WHEN regexp_full_match(field, '"([^"\\]|\\.)*"') THEN replace(field[2:-2], '\"', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1)] AS fields
    FROM csv_lines
),
semicolon_headers AS (
    SELECT file_id, expected,
           [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN fields] AS names
    FROM split_at_semicolons JOIN csv_headers USING (file_id)
    WHERE is_header AND len(string_split(line, ';')) > len(string_split(line, ','))
)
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
FROM split_at_semicolons JOIN semicolon_headers USING (file_id)
WHERE NOT is_header
  AND list_bool_and([len(list_filter(names, lambda name: name = lower(wanted))) = 1 FOR wanted IN expected])

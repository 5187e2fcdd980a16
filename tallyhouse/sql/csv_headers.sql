-- Each raw file's header names in lower case, beside the names expected.
-- uses: csv_lines
SELECT file_id,
       ['uuid', 'Country', 'ItemType', 'SalesChannel', 'OrderPriority', 'OrderDate', 'Region', 'ShipDate',
        'UnitsSold', 'UnitPrice', 'UnitCost', 'TotalRevenue', 'TotalCost', 'TotalProfit'] AS expected,
       [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR name IN coalesce(fields, [])] AS names
FROM csv_files
LEFT JOIN (SELECT * FROM csv_lines WHERE is_header) USING (file_id)

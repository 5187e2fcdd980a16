WITH counts AS (
    SELECT column_name, value, count(*) FILTER (in_batch) AS staged, count(*) FILTER (NOT in_batch) AS stored
    FROM (SELECT *, true AS in_batch FROM staged_orders UNION ALL SELECT *, false FROM warehouse_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (country, item_type, sales_channel, order_priority, region))
    GROUP BY column_name, value
)
SELECT column_name,
       sum(abs(staged / (SELECT nullif(count(*), 0) FROM staged_orders)
               - stored / (SELECT nullif(count(*), 0) FROM warehouse_orders))) / 2 AS distance,
       count(*) FILTER (stored = 0) AS new_values,
       CAST(coalesce(sum(staged) FILTER (stored = 0), 0) AS BIGINT) AS new_value_rows
FROM unnest(['country', 'item_type', 'sales_channel', 'order_priority', 'region']) fields(column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name

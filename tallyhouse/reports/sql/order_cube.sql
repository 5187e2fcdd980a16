SELECT CAST(grouping(region, item_type, sales_channel, order_priority) AS INT) AS grouping_mask,
       region, item_type, sales_channel, order_priority,
       CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost,
       CAST(sum(total_profit) AS DECIMAL(18, 2)) AS total_profit,
       CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
       count(*) AS order_count
FROM warehouse_orders
GROUP BY CUBE (region, item_type, sales_channel, order_priority)
HAVING count(*) > 0

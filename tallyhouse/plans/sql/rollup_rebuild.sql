SELECT CASE grouping(region, country) WHEN 1 THEN 'region' WHEN 2 THEN 'country_item' ELSE 'total' END AS rollup_name,
       region, country, item_type,
       CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost,
       CAST(sum(total_profit) AS DECIMAL(18, 2)) AS total_profit,
       CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
       count(*) AS order_count
FROM warehouse_orders
GROUP BY GROUPING SETS ((region), (country, item_type), ())

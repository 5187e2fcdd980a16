SELECT uuid, country, item_type, rule_name, stated, CAST(computed AS DECIMAL(22, 2)) AS expected,
       CAST(stated - computed AS DECIMAL(22, 2)) AS difference
FROM (
    SELECT *, 'revenue' AS rule_name, total_revenue AS stated,
           units_sold * CAST(unit_price AS DECIMAL(22, 2)) AS computed
    FROM warehouse_orders
    UNION ALL SELECT *, 'cost', total_cost, units_sold * CAST(unit_cost AS DECIMAL(22, 2)) FROM warehouse_orders
    UNION ALL SELECT *, 'profit', total_profit, total_revenue - total_cost FROM warehouse_orders
)
WHERE stated <> computed

WITH layouts(suffix, column_names, staged, stored) AS (
    SELECT '', 'uuid,country,item_type,sales_channel,order_priority,order_date,region,ship_date,'
               || 'units_sold,unit_price,unit_cost,total_revenue,total_cost,total_profit',
           (SELECT count(*) FROM staged_orders), (SELECT count(*) FROM warehouse_orders)
    UNION ALL
    SELECT '_by_region', 'region,total_revenue,total_cost,total_profit,total_units_sold,order_count',
           0, (SELECT count(*) FROM old_region_totals)
    UNION ALL
    SELECT '_by_country_item', 'country,item_type,total_revenue,total_cost,total_profit,total_units_sold,order_count',
           0, (SELECT count(*) FROM old_country_item_totals)
)
SELECT 'stage_sales' || suffix AS table_name, column_names, staged AS row_count FROM layouts
UNION ALL
SELECT 'target_sales' || suffix, column_names, stored FROM layouts
ORDER BY table_name

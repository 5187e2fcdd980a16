WITH staged AS (
    SELECT country, item_type,
           CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue,
           CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost,
           CAST(sum(total_profit) AS DECIMAL(18, 2)) AS total_profit,
           CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
           count(*) AS order_count
    FROM warehouse_orders
    GROUP BY country, item_type
)
SELECT * FROM old_country_item_totals ANTI JOIN staged USING (country, item_type)
UNION ALL
SELECT * FROM staged
